"""Sketch-based approximate aggregations for tables where exact results are too expensive.

Each task builds its own fixed-size sketches, and only the sketches are shuffled. They are merged in
two stages so that no single task receives a sketch from every scan task of a very large table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tallymark.functions.arithmetic import exact_sum, total
from tallymark.functions.columns import ColumnOrName, explode_records, column
from tallymark.operators.profiling import QUARTILES
from tallymark.sources.scratch import materialize

# KLL sketch size; gives a quantile rank error of about 1 in 5,000.
_KLL_K = 16_384

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_K = 14

# With a million scan tasks, each merge stage combines about this many sketches per group.
_MERGE_FAN_IN = 1000


def group_for_partial_merge(df: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Group by the keys and by buckets of adjacent partitions for the first merge stage."""
    partition_bucket = floor(spark_partition_id() / _MERGE_FAN_IN)
    return df.withColumn("_run", partition_bucket).groupBy(*keys, "_run")


def quantile_sketch(value_col: ColumnOrName) -> Column:
    return kll_sketch_agg_double(column(value_col).cast("double"), _KLL_K)


def merge_quantile_sketches(sketch: ColumnOrName) -> Column:
    return kll_merge_agg_double(column(sketch), _KLL_K)


def extract_quantiles(
    sketch: ColumnOrName, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one named column per quantile, with null values if the sketch is empty."""
    quantiles = kll_sketch_get_quantile_double(
        column(sketch), lit(list(probabilities.values()))
    )
    quantiles = when(kll_sketch_get_n_double(column(sketch)) > 0, quantiles)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def approx_summary(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the exact count, mean, stddev, min and max, and approximate quartiles, per group."""
    partial_aggs = group_for_partial_merge(df, group_col).agg(
        F.count(value_col).alias("size"),
        exact_sum(value_col).alias("sum"),
        var_pop(value_col).alias("variance"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        quantile_sketch(value_col).alias("sketch"),
    )
    count = col("size")
    group_window = Window.partitionBy(group_col)
    group_mean = try_divide(
        F.sum("sum").over(group_window), F.sum(count).over(group_window)
    )
    sum_of_squares = count * (
        col("variance") + (try_divide("sum", count) - group_mean) ** 2
    )
    return (
        partial_aggs.withColumn("squares", sum_of_squares)
        .groupBy(group_col)
        .agg(
            F.sum(count).alias("value_count"),
            try_divide(exact_sum("sum"), F.sum(count)).alias("mean_value"),
            sqrt(try_divide(F.sum("squares"), F.sum(count) - 1)).alias("std_value"),
            F.min("low").alias("min_value"),
            *extract_quantiles(merge_quantile_sketches("sketch"), QUARTILES),
            F.max("high").alias("max_value"),
        )
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count in one pass."""
    partial_aggs = group_for_partial_merge(df).agg(
        array(*(F.count(column(name)) for name in df.columns)).alias("filled"),
        array(*map(_distinct_sketch, df.columns)).alias("seen"),
    )
    column_indices = range(len(df.columns))
    counts = partial_aggs.agg(
        array(*(total(partial_aggs.filled[i]) for i in column_indices)).alias("filled"),
        array(
            *(
                hll_sketch_estimate(hll_union_agg(partial_aggs.seen[i]))
                for i in column_indices
            )
        ).alias("kinds"),
    )
    return counts.select(
        explode_records(
            {
                "column_name": name,
                "non_null_count": counts.filled[index],
                "distinct_estimate": least(counts.kinds[index], counts.filled[index]),
            }
            for index, name in enumerate(df.columns)
        )
    )


def rolling_approx_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Estimate daily and trailing ``window_days`` distinct counts for each date that has rows.

    The table is scanned once. Each daily sketch is then merged into every window covering that day.
    """
    daily_sketches = df.groupBy(date_col).agg(
        F.count("*").alias("rows"), _distinct_sketch(value_col).alias("seen")
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add(date_col, "age").alias("date"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("seen"))).alias("daily"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("trailing"),
        )
        .dropna(subset="row_count")
        .withColumn("daily", least("daily", "row_count"))
        .withColumn("trailing", greatest("trailing", "daily"))
    )


def _distinct_sketch(name: str) -> Column:
    # HLL sketches support few types and ignore empty strings, so hash the values first.
    value = column(name)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_K)


def heavy_hitters(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return the keys that account for at least ``min_fraction`` of the rows with a non-null key.

    A single scan computes exact per-key counts, which give both the total and the heavy hitters.
    """
    counts = (
        df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("estimated_rows"))
    )
    counts = materialize(counts)
    counts = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return counts.filter(try_divide("estimated_rows", "total_rows") >= min_fraction)
