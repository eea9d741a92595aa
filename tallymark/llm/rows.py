"""Helpers for join keys, deterministic sampling and packing input rows into structs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

from tallymark.functions.columns import column

_FRACTION_BITS = 52


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct(
        column(id_column).alias("id"), F.hash(column(text_column)).alias("variant")
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(column, df.columns)).alias("row")


def unpack_rows(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``extra_columns``, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): value.alias(name) for name, value in extra_columns.items()
    }
    return df.select(*columns.values())


def hash_uniform(*values: Column) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(*values), 64 - _FRACTION_BITS)
    return (bits + 0.5) / 2**_FRACTION_BITS


def bounded_sample(df: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows`` rows by hashing ``id``."""
    draw = hash_uniform(lit("sample"), col("id"))
    # Pre-filter so the final sort sees on the order of ``max_rows`` rows, whatever the task count.
    return (
        df.filter(draw < (2 * max_rows + 100) / max(total_rows, 1))
        .orderBy(draw)
        .limit(max_rows)
    )
