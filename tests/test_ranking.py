"""Tests comparing range-partitioned ranks and running totals with Spark window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    dense_rank,
    desc,
    desc_nulls_last,
    rank,
    row_number,
    zeroifnull,
)

from tallymark.operators import ranking
from tests.support import (
    assert_rows,
    create_dataframe,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
)


def create_skewed_scores(spark, seed):
    """Generate scores with about half the rows in one group and ties that span partitions."""
    rng = random.Random(seed)
    groups = [None, "a", "b", *["hot"] * 3]
    values = [*[None] * 8, *[5] * 15, *range(20)]
    rows = [(rng.choice(groups), rng.choice(values)) for _ in range(600)]
    return create_dataframe(spark, rows, "team string, score int").repartition(9)


@pytest.mark.parametrize("groups", [[], ["team"]], ids=["table", "groups"])
@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("slices", [1, 23])
def test_ranks_match_window_functions(spark, setting, groups, descending, slices):
    setting("spark.sql.shuffle.partitions", slices)
    df = create_skewed_scores(spark, slices)
    order = desc_nulls_last("score") if descending else asc_nulls_last("score")
    window = Window.partitionBy(*groups).orderBy(order)
    expected_df = df.select("*", rank().over(window), dense_rank().over(window))
    assert_rows(
        ranking.with_ranks(df, "score", groups, descending), collect_rows(expected_df)
    )


@pytest.mark.parametrize("groups", [[], ["team"]], ids=["table", "groups"])
def test_row_numbers_and_running_totals_match_window_functions(spark, groups):
    df = create_skewed_scores(spark, 0)
    weight = zeroifnull("score") - 3
    order = [desc("score"), asc("team")]
    window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = ranking.with_row_numbers(df, order, "place", groups)
    assert_rows(numbered_df, collect_rows(df.select("*", row_number().over(window))))
    running_total_df = ranking.with_running_total(df, order, weight, "total", groups)
    assert_rows(
        running_total_df, collect_rows(df.select("*", F.sum(weight).over(window)))
    )


def test_row_numbering_distributes_identical_rows_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "'one' AS team", "1 AS score"
    )
    numbered_df = ranking.with_row_numbers(df, [asc("score")], "place", ["team"])
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 8001))
    assert largest_partition_share(numbered_df) < 1 / 4


def test_top_per_group_keeps_ties_and_filters_before_shuffle(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), ("a", None), (None, None)]
    df = create_dataframe(spark, rows, "team string, score int").repartition(2)
    top_df = ranking.top_per_group(df, ["team"], "score")
    assert_rows(top_df, [("a", 3), ("a", 3), (None, None)])
    assert "1, Partial" in get_physical_plan(top_df)
