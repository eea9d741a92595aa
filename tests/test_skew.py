"""Tests for correctness and partition balance of joins, sorts and deduplication on skewed keys."""

import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last, xxhash64

from tallymark.operators import skew
from tallymark.operators.comparison import filter_unmatched
from tallymark.operators.duplicates import deduplicate_hot_rows, find_new_rows
from tallymark.operators.skew import (
    skew_join,
    salted_sort,
    flag_first_per_key,
    find_hot_keys,
)
from tests.support import (
    assert_rows,
    create_dataframe,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a third have null keys."""
    return spark.range(0, 30_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 + 10 END AS key",
        "if(id % 3 = 0, 0, id % 11) AS value",
    )


@pytest.fixture
def lookup(spark):
    rows = [
        (7, "hot"),
        (7, "again"),
        (None, "null"),
        *((key, "even") for key in range(0, 900, 2)),
    ]
    return create_dataframe(spark, rows, "key bigint, label string")


def test_find_hot_keys_returns_only_skewed_key(skewed):
    (key_hash,) = skewed.filter("key = 7").select(xxhash64("key")).first()
    assert list(find_hot_keys(skewed, ["key"])) == [key_hash]
    assert find_hot_keys(skewed.limit(0), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, lookup, no_broadcast, how):
    assert_rows(
        skew_join(skewed, lookup, "key", how),
        collect_rows(skewed.join(lookup, "key", how)),
    )


def test_salted_join_distributes_hot_and_null_keys(
    skewed, lookup, no_broadcast, setting
):
    setting("spark.sql.shuffle.partitions", 32)
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert largest_partition_share(skew_join(skewed, lookup, "key", "left")) < 1 / 8


def test_lookup_is_broadcast_only_below_threshold(skewed, lookup, setting):
    assert "BroadcastHashJoin" in get_physical_plan(skew_join(skewed, lookup, "key"))
    setting("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_physical_plan(skew_join(skewed, lookup, "key"))


def test_filter_unmatched_avoids_shuffle_when_few_keys_are_unmatched(
    spark, skewed, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", 10_000)
    unmatched_df = filter_unmatched(skewed, spark.range(11, 100_000).toDF("key"), "key")
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)
    assert_rows(unmatched_df, collect_rows(skewed.filter("key IS NULL OR key < 11")))


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError):
        skew_join(skewed, lookup, "key", "full")


def test_skew_join_rejects_mismatched_key_types_even_for_small_tables(skewed, lookup):
    with pytest.raises(TypeError):
        skew_join(skewed, lookup.withColumn("key", col("key").cast("int")), "key")


def test_exactly_one_row_per_key_is_flagged_first(skewed, setting):
    setting("spark.sql.shuffle.partitions", 32)
    flagged_df = flag_first_per_key(skewed, "key", [desc("value")], "is_first")
    expected_df = skewed.dropna().groupBy("key").max("value")
    assert_rows(
        flagged_df.filter("is_first").drop("is_first"), collect_rows(expected_df)
    )
    assert_rows(flagged_df.drop("is_first"), collect_rows(skewed))
    assert largest_partition_share(flagged_df) < 1 / 8
    flagged_df.collect()
    assert "ReusedExchange" in get_physical_plan(flagged_df)


def test_only_hot_rows_are_deduplicated(skewed):
    other_rows = collect_rows(skewed.filter("key IS DISTINCT FROM 7"))
    assert_rows(deduplicate_hot_rows(skewed), [(7, 0), *other_rows])


def test_find_new_rows_scales_partitions_with_history_size(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "_BYTES_PER_TASK", 1600)
    history_df, incoming_df = (
        spark.range(*bounds).selectExpr("id", "nullif(id % 2, 0) AS value")
        for bounds in ((0, 3000), (2500, 3500))
    )
    new_df = find_new_rows(incoming_df, history_df)
    assert_rows(new_df, collect_rows(incoming_df.filter("id >= 3000")))
    assert largest_partition_share(new_df) < 1 / 16


def test_salted_sort_distributes_ties_and_preserves_order(skewed):
    sorted_df = salted_sort(skewed, desc_nulls_last("key"))
    keys = [row.key or 0 for row in sorted_df.collect()]
    assert keys == sorted(keys, reverse=True) and len(keys) == 30_000
    assert largest_partition_share(sorted_df) < 1 / 5
