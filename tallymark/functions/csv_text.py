"""Parse CSV text stored in a column, with one record per line.

``from_csv`` requires one schema for all rows and silently repairs stray quotes. Each delivered
file has its own header, and malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_END_PATTERN = r"\r?\n"


def split_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF."""
    return split(content, _LINE_END_PATTERN)


def parse_header(content: Column) -> Column:
    """Parse column names from the first line, stripping any BOM; empty if that line is empty."""
    first_line = split(content, _LINE_END_PATTERN, 2)[0]
    header = nullif(regexp_replace(first_line, "\\A\ufeff", ""), lit(""))
    return coalesce(split(header, ","), array())


def parse_fields(line: Column) -> Column:
    """Parse a line into unquoted field values; null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"),
        transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return replace(unquoted, lit('""'), lit('"'))
