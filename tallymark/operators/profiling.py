"""Exact table profiling: shape, missing values, statistics, frequent values, head and tail."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    floor,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallymark.functions.arithmetic import total
from tallymark.functions.columns import explode_records, column
from tallymark.functions.parsing import null_if_blank
from tallymark.functions.preference import smallest
from tallymark.operators.duplicates import count_by_key
from tallymark.operators.ranking import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's position, type and missing count (null, NaN or empty) in one pass."""
    counts = df.agg(
        count("*").alias("rows"),
        array(*(count(null_if_blank(*field)) for field in df.dtypes)).alias("filled"),
    )
    return counts.select(
        explode_records(
            {
                "column_name": name,
                "position": index + 1,
                "data_type": data_type,
                "row_count": counts.rows,
                "missing_count": counts.rows - counts.filled[index],
            }
            for index, (name, data_type) in enumerate(df.dtypes)
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles of numeric columns.

    Spark's exact ``percentile`` collects all of a column's values in one task. This instead
    locates the quartiles using a cumulative count over the distinct values.
    """
    value = col("value")
    frequency = col("row_count")
    size = col("size")
    counts = _value_counts(df, columns, "double")
    cumulative = with_running_total(
        counts, [value], frequency, "reach", groups=["column_name"]
    )
    column_stats = cumulative.groupBy("column_name").agg(
        F.sum(frequency).alias("size"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
    raw_sum_sq = F.sum(frequency * (value - col("mean")) ** 2)
    sum_sq = when(count(value) > 1, raw_sum_sq).otherwise(0.0)
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode_records({"column_name": name} for name in columns)
    )
    return (
        cumulative.join(broadcast(column_stats), "column_name")
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(frequency).alias("value_count"),
            F.max("mean").alias("mean_value"),
            sqrt(try_divide(sum_sq, F.max(size) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                _interpolate_at((size - 1) * q).alias(name)
                for name, q in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def _interpolate_at(position: Column) -> Column:
    """Return an aggregate that interpolates the value at a zero-based fractional position."""
    lower = F.min(when(col("reach") > floor(position), col("value")))
    upper = F.min(when(col("reach") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def most_frequent(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return each column's ``n`` most frequent non-null values, breaking ties lexicographically.

    Spark applies the limit within each task before shuffling a column's top values.
    """
    by_frequency = Window.partitionBy("column_name").orderBy(desc("row_count"), "value")
    position = row_number().over(by_frequency).alias("position")
    return (
        _value_counts(df, columns, "string")
        .select("column_name", position, "value", "row_count")
        .filter(col("position") <= n)
    )


def _value_counts(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    cast_df = df.select(*(column(name).cast(data_type) for name in columns))
    values = cast_df.unpivot([], None, "column_name", "value").dropna(subset="value")
    return count_by_key(values, "column_name", "value")


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with a 1-based ``position``."""
    return _with_positions(
        df.orderBy(*map(asc_nulls_last, order_by)).limit(n), order_by
    )


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in ascending order, nulls last, with a 1-based ``position``."""
    return _with_positions(
        df.orderBy(*map(desc_nulls_first, order_by)).limit(n), order_by
    )


def _with_positions(small_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    entry = struct(struct(*map(smallest, order_by)), struct("*").alias("row"))
    return (
        small_df.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries"))
        .select((col("pos") + 1).alias("position"), "col.row.*")
    )
