"""Time series with one row per day or period. Size depends on the date range, not data volume."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, floor, lit, sequence

from tallymark.operators.duplicates import count_by_key

_LOOKBACKS_PER_BLOCK = 12


def count_rows_per_day(df: DataFrame, date_col: str) -> DataFrame:
    """Return the ``row_count`` per ``date`` for a batch or streaming DataFrame."""
    return count_by_key(df, col(date_col).alias("date"))


def fill_missing_dates(counts: DataFrame) -> DataFrame:
    """Fill gaps between the first and last ``date`` with zero counts, so outages are visible.

    ``counts`` is read twice, so it should be materialized.
    """
    counts = counts.select("date", "row_count")
    span = counts.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    offsets = span.withColumn(
        "step", explode(sequence(lit(0), datediff("last", "first")))
    )
    date_spine = offsets.select(date_add("first", "step").alias("date"))
    return date_spine.join(counts, "date", "left").fillna({"row_count": 0})


def with_trailing_aggregates(
    series: DataFrame,
    time_index: Column,
    lookback: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over rows whose integer ``time_index`` is 1 to ``lookback`` below each row's.

    The series is partitioned into blocks that are processed independently. Rows near the end of a
    block are replicated into the next one to complete the windows of its first rows.
    """
    block_size = lookback * _LOOKBACKS_PER_BLOCK
    own_block = floor(time_index / block_size)
    last_block = floor((time_index + lookback) / block_size)
    window = (
        Window.partitionBy("_block").orderBy(time_index).rangeBetween(-lookback, -1)
    )
    return (
        series.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_block") == own_block)
        .drop("_block")
    )
