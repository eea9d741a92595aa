"""Synthetic data and helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded   three\nwords ",
    "ÄÖ İ ǅ no break\x1cor\x85split 😀 \x00 nul",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """
    id key row node group count size label weight score origin target copies secrets ids variant
    start end rank list vector content _salt _slice Word n
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate random text with skewed word frequencies, as in natural language."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, plus conflicting columns."""
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*_INTERNAL_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.withColumns({name: lit("theirs") for name in names})
