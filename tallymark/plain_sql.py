"""Reference SQL that defines each report's expected output from the input tables.

The statements use the DuckDB dialect and favour clarity over speed. The tests compare each
report with its statement. A statement can reference another as a table with ``$name``.
"""

import re
from functools import cache
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\$([a-z_]+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Inline each ``$name`` reference in ``sql`` as a subquery."""
    return _REFERENCE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
