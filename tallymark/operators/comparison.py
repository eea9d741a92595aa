"""Compare two tables by key, by field and by whole row. Null keys never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallymark.operators.duplicates import count_by_key
from tallymark.operators.reports import union_with_label
from tallymark.operators.skew import skew_join
from tallymark.session import can_broadcast
from tallymark.sources.scratch import materialize


def flag_unmatched(
    df: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that flags rows whose key has no match in ``other``.

    If ``other`` has too many keys to broadcast, the unmatched keys are computed first. They are
    usually few enough to broadcast, so only keys are shuffled instead of whole rows.
    """
    other_keys = other.select(key).distinct()
    has_marker = col(flag_col).isNotNull()
    marked_keys = other_keys.withColumn(flag_col, lit(True))
    if can_broadcast(other_keys):
        return skew_join(df, marked_keys, key, "left").withColumn(flag_col, ~has_marker)
    key_counts = materialize(count_by_key(df, key).join(marked_keys, key, "left"))
    unmatched = materialize(
        key_counts.filter(~has_marker).select(key, lit(True).alias(flag_col))
    )
    joined = skew_join(df, unmatched, key, "left", probe=key_counts, weight="row_count")
    return joined.withColumn(flag_col, has_marker | col(key).isNull())


def filter_unmatched(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key has no match in ``other`` (anti join), preserving duplicates."""
    return flag_unmatched(df, other, key, "_stray").filter("_stray").drop("_stray")


def filter_matched(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key has a match in ``other`` (semi join), preserving duplicates."""
    return flag_unmatched(df, other, key, "_stray").filter("NOT _stray").drop("_stray")


def field_differences(
    left: DataFrame, right: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return each differing ``left_value`` and ``right_value`` per shared key and ``field_name``.

    Each side is deduplicated per key and field before the join, so duplicate rows cause no
    fan-out: apart from pairs of equal values, every joined row is part of the result.
    """

    def unpivot_distinct(df: DataFrame, value_col: str) -> DataFrame:
        string_df = df.dropna(subset=key).select(
            key, *(col(f).cast("string") for f in fields)
        )
        return string_df.unpivot(key, list(fields), "field_name", value_col).distinct()

    pairs = skew_join(
        unpivot_distinct(left, "left_value"),
        unpivot_distinct(right, "right_value"),
        [key, "field_name"],
    )
    return pairs.filter(~col("left_value").eqNullSafe(col("right_value")))


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count differs between two table snapshots."""
    is_after = col("_is_after")
    return (
        union_with_label("_is_after", {False: before, True: after})
        .groupBy(*before.columns)
        .agg(
            count_if(~is_after).alias("copies_before"),
            count_if(is_after).alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )
