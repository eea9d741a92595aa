"""Row numbers, ranks and running totals for groups of any size, including the whole table.

A window function sends each group to one task. These operators instead range-partition the rows
into ordered slices of roughly equal size. The window runs within each slice, and a group that
spans slices gets an offset from its preceding slices. Only one group can cross a slice boundary,
so there is at most one offset row per shuffle partition and the offsets are safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallymark.operators.skew import build_skewed_group_filter, salt_hash
from tallymark.session import get_shuffle_partitions
from tallymark.sources.scratch import materialize

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    groups: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1; rows that tie on ``order_by`` get consecutive numbers.

    Only groups too large for one partition are sliced; the rest use a regular window. If ``df``
    is expensive to compute, pass its source table as ``probe`` to detect skewed groups there.
    """
    if not groups:
        return with_running_total(df, order_by, lit(1), output_col)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*groups).orderBy(*order_by))
        .cast("bigint")
    )
    is_skewed = build_skewed_group_filter(df if probe is None else probe, groups)
    if is_skewed is None:
        return df.withColumn(output_col, row_number)
    skewed_df = with_running_total(
        df.filter(is_skewed), order_by, lit(1), output_col, groups
    )
    return (
        df.filter(~is_skewed).withColumn(output_col, row_number).unionByName(skewed_df)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of a non-null ``weight`` per group, including the current row."""
    sliced, groups = _assign_slices(df, groups, order_by)
    offsets = (
        sliced.groupBy(*groups, _SLICE)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *groups,
            _SLICE,
            F.sum("_weight").over(_preceding_slices_window(groups)).alias("_before"),
        )
    )
    window = _within_slice_window(groups, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    summed = _repartition_by_slice(sliced).withColumn(
        output_col, F.sum(weight).over(window)
    )
    summed = _join_slice_offsets(summed, offsets, groups)
    return summed.select(
        *df.columns, (col(output_col) + zeroifnull("_before")).alias(output_col)
    )


def with_ranks(
    df: DataFrame, value_col: str, groups: Sequence[str] = (), descending: bool = True
) -> DataFrame:
    """Add SQL-style ``rank`` and ``dense_rank`` ordered by ``value_col``; nulls tie for last."""
    order_by = [desc_nulls_last(value_col) if descending else asc_nulls_last(value_col)]
    sliced, groups = _assign_slices(df, groups, order_by)
    window = _within_slice_window(groups, order_by)
    ranked = _repartition_by_slice(sliced).withColumns(
        {"_rank": F.rank().over(window), "_dense": dense_rank().over(window)}
    )
    rank = coalesce(
        when(col("_rank") == 1, col("_rank_of_tie")),
        zeroifnull("_before") + col("_rank"),
    )
    return _join_slice_offsets(
        ranked, _compute_rank_offsets(ranked, value_col, groups), groups
    ).select(
        *df.columns,
        rank.alias("rank"),
        (zeroifnull("_values_before") + col("_dense")).alias("dense_rank"),
    )


def top_per_group(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows with the maximum ``value_col`` in each group, including ties.

    Spark also applies this rank filter before the shuffle, so each task emits only its local
    top rows.
    """
    rank = F.rank().over(
        Window.partitionBy(*groups).orderBy(desc_nulls_last(value_col))
    )
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def _assign_slices(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column]
) -> tuple[DataFrame, Sequence[str]]:
    """Return the materialized rows with their slice ids, and the grouping columns."""
    # Using the salt as the last range key splits even long runs of ties across partitions.
    ranged = df.withColumn(_SLICE, salt_hash(df)).repartitionByRange(
        *groups, *order_by, _SLICE
    )
    sliced = ranged.withColumns({_SLICE: spark_partition_id(), _WHOLE_TABLE: lit(True)})
    # Spark resamples the range boundaries on every read; materializing keeps the slices stable.
    return materialize(sliced), groups or [_WHOLE_TABLE]


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), _SLICE)


def _within_slice_window(
    groups: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return Window.partitionBy(*groups, _SLICE).orderBy(*order_by)


def _across_slices_window(groups: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*groups).orderBy(_SLICE)


def _preceding_slices_window(groups: Sequence[str]) -> WindowSpec:
    return _across_slices_window(groups).rowsBetween(Window.unboundedPreceding, -1)


def _compute_rank_offsets(
    ranked: DataFrame, value_col: str, groups: Sequence[str]
) -> DataFrame:
    """Compute rank and dense-rank offsets per group and slice, plus any cross-slice tie's rank."""
    slices = ranked.groupBy(*groups, _SLICE).agg(
        count("*").alias("_rows"),
        F.max("_dense").alias("_values"),
        F.max("_rank").alias("_last_rank"),
        min_by(value_col, "_rank").alias("_first"),
        max_by(value_col, "_rank").alias("_last"),
    )
    preceding = _preceding_slices_window(groups)
    row_offset = F.sum("_rows").over(preceding)
    prev_value = lag("_last").over(_across_slices_window(groups))
    slices = slices.withColumns(
        {
            "_before": row_offset,
            "_tied": row_offset.isNotNull() & col("_first").eqNullSafe(prev_value),
        }
    )
    is_tied = col("_tied")
    num_new_values = col("_values") - is_tied.cast("int")
    last_new_rank = when(num_new_values > 0, zeroifnull("_before") + col("_last_rank"))
    return slices.select(
        *groups,
        _SLICE,
        "_before",
        (F.sum(num_new_values).over(preceding) - is_tied.cast("int")).alias(
            "_values_before"
        ),
        when(is_tied, F.max(last_new_rank).over(preceding)).alias("_rank_of_tie"),
    )


def _join_slice_offsets(
    df: DataFrame, offsets: DataFrame, groups: Sequence[str]
) -> DataFrame:
    join_key = struct(*groups, _SLICE)
    boundary_offsets = offsets.filter(col("_before").isNotNull()).withColumn(
        "_part", join_key
    )
    lookup = broadcast(boundary_offsets.drop(*groups, _SLICE))
    return df.withColumn("_part", join_key).join(lookup, "_part", "left")
