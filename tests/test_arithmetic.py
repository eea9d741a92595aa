"""Tests for the sum and ratio functions."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymark.functions.arithmetic import (
    exact_sum,
    money_mean,
    percentage,
    relative_difference,
)
from tests.support import create_dataframe, collect_rows


def compute_exact_sum(spark, amounts, partitions=1):
    df = create_dataframe(spark, [(amount,) for amount in amounts], "amount double")
    return df.repartition(partitions).agg(exact_sum("amount")).first()[0]


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**7), 10**8)) / 10_000 for _ in range(3000)]
    assert compute_exact_sum(spark, map(float, amounts), partitions) == float(
        sum(amounts)
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([None], None),
        ([], None),
        ([1e-12, 1e-12], 2e-12),
        ([1e40], 1e40),
    ],
)
def test_exact_sum_edge_cases(spark, amounts, expected):
    assert compute_exact_sum(spark, amounts) == expected


def test_percentage_rounds_half_up(spark):
    df = create_dataframe(
        spark, [(1, 32), (107, 4000), (0, 5), (1, 0)], "part bigint, whole bigint"
    )
    percentages = collect_rows(df.select(percentage("part", "whole")))
    assert percentages == [(3.13,), (2.68,), (0.0,), (None,)]


def test_relative_difference_is_null_for_zero_baseline_or_null_input(spark):
    df = create_dataframe(
        spark, [(-3.0, -2.0), (1.0, 0.0), (None, 1.0)], "a double, b double"
    )
    assert collect_rows(df.select(relative_difference("a", "b"))) == [
        (0.5,),
        (None,),
        (None,),
    ]


def test_money_mean_just_below_a_half_cent_rounds_down(spark):
    amount = when(col("id") == 0, 100).otherwise(0).cast("decimal(10,2)")
    mean = spark.range(20_001).agg(F.round(money_mean(amount), 2)).first()[0]
    assert mean == 0
