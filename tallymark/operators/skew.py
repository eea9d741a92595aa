"""Skew-resistant joins, sorts and first-row-per-key selection.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits a window partition or rows with equal sort keys. Most joins in this library have an
aggregate on one side, so they salt their hot keys explicitly.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    greatest,
    grouping,
    isnull,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallymark.functions.columns import ColumnOrName, column
from tallymark.session import can_broadcast, get_shuffle_partitions

_SALT = "_salt"

# Sampling fraction for hot key detection, and the minimum sample count for a key to qualify.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10

# Salt buckets are hash partitioned, so they must be small enough for several to share a partition.
_SPLITS_PER_PARTITION = 4

# A task's hash tables and sort buffers take several times the size of its input.
_BYTES_PER_TASK = 32 * 2**20
_BYTES_PER_FIELD = 8


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate how many partitions a flat DataFrame needs for each to fit in task memory.

    The result is at least the session's shuffle partition count. The data is scanned once to
    measure it, because compressed file size is a poor estimate of in-memory size.
    """
    variable_width_cols = [
        column(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    row_bytes = sum(
        (coalesce(octet_length(col), lit(0)) for col in variable_width_cols),
        fixed_bytes,
    )
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
    )


def salt_hash(df: DataFrame) -> Column:
    """Return a hash for salting rows that share a key.

    The hash includes the input partition id, so identical rows from different partitions are also
    spread out. Unlike a random salt, it is deterministic across task retries.
    """
    return xxhash64(spark_partition_id(), *_hashable_columns(df))


def salted_sort(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort with a salt as tiebreaker, so rows with equal sort keys can span several partitions."""
    return df.withColumn(_SALT, salt_hash(df)).orderBy(*order_by, _SALT).drop(_SALT)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A key is hot if it would fill a large part of a partition, so there are at most four per shuffle
    partition regardless of table size. Frequencies are sampled, which affects load balance but
    never results. For pre-aggregated input, pass the count column as ``weight`` to skip sampling.
    """
    total_buckets = _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    if weight is None:
        weighted_keys = (
            df.select(*keys)
            .sample(_SAMPLE_FRACTION, seed=0)
            .withColumn("_seen", lit(1))
        )
    else:
        weighted_keys = df.select(
            *keys, (F.col(weight) * _SAMPLE_FRACTION).alias("_seen")
        )
    counts = (
        weighted_keys.select(_hash_keys(keys).alias("key"), "_seen")
        .rollup("key")
        .agg(F.sum("_seen").alias("rows"), grouping("key").alias("is_total"))
        .filter(F.col("rows") >= _MIN_SAMPLE_COUNT)
    )
    top_counts = counts.orderBy(desc("is_total"), desc("rows")).take(total_buckets + 1)
    buckets_by_key = {
        row.key: math.ceil(total_buckets * row.rows / top_counts[0].rows)
        for row in top_counts
    }
    return {
        key: num_buckets
        for key, num_buckets in buckets_by_key.items()
        if key is not None and num_buckets > 1
    }


def build_skewed_group_filter(df: DataFrame, groups: Sequence[str]) -> Column | None:
    """Return a predicate for rows in groups larger than a partition, including null groups.

    Return None if no group is that large.
    """
    group_key = struct(*groups)
    hot_keys = find_hot_keys(df.select(group_key.alias("group")), ["group"])
    oversized_keys = [
        key
        for key, num_buckets in hot_keys.items()
        if num_buckets > _SPLITS_PER_PARTITION
    ]
    return xxhash64(group_key).isin(oversized_keys) if oversized_keys else None


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``df`` may have hot keys.

    A lookup within the session's broadcast threshold uses a regular join, so ``df`` is not
    shuffled. Otherwise each hot key is salted and its lookup rows are replicated for each salt
    bucket. If ``df`` is expensive to compute, pass its source table as ``probe`` to detect hot keys
    there, with ``weight`` naming the count column if it is pre-aggregated. The salt hashes every
    column, so select the required columns first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join can't be split by the keys of its left side")
    join_keys = [on] if isinstance(on, str) else list(on)
    if df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes:
        raise TypeError(
            f"{join_keys} need the same types on both sides, or their hashes would differ"
        )
    if can_broadcast(lookup_df):
        joined = df.join(lookup_df, join_keys, how)
    else:
        hot_keys = find_hot_keys(df if probe is None else probe, join_keys, weight)
        salted_lookup = lookup_df.withColumn(
            _SALT,
            explode(sequence(lit(0), _salt_bucket_count(join_keys, hot_keys) - 1)),
        )
        joined = (
            _add_salt(df, join_keys, hot_keys)
            .join(salted_lookup, [*join_keys, _SALT], how)
            .drop(_SALT)
        )
    return joined.select(
        *df.columns, *(c for c in joined.columns if c not in df.columns)
    )


def flag_first_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    name: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a flag that is true on exactly one row per non-null key: the first by ``order_by``."""
    hot_keys = find_hot_keys(df if probe is None else probe, [key])
    # Break ties by row hash so both branches reading the shuffle below pick the same first rows.
    bucket_window = Window.partitionBy(key, _SALT).orderBy(
        *order_by, xxhash64(*_hashable_columns(df))
    )
    is_first_in_bucket = row_number().over(bucket_window) == 1
    flagged = _add_salt(df, [key], hot_keys).withColumn(
        name, F.col(key).isNotNull() & is_first_in_bucket
    )
    if not hot_keys:
        return flagged.drop(_SALT)
    # Re-rank only the first row of each hot key's salt buckets. As a single expression, the
    # predicate is not pushed below the window, so both branches reuse the same shuffle.
    is_candidate = least(F.col(name), _salt_bucket_count([key], hot_keys) > 1)
    reranked = (
        flagged.filter(is_candidate)
        .withColumn(_SALT, lit(0))
        .withColumn(name, is_first_in_bucket)
    )
    return flagged.filter(~is_candidate).unionByName(reranked).drop(_SALT)


def _hashable_columns(df: DataFrame) -> list[Column]:
    return [column(name) for name, dtype in df.dtypes if "map<" not in dtype]


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns, returning null if any is null because such keys never join."""
    has_null = greatest(lit(False), *map(isnull, keys))
    return when(~has_null, xxhash64(*keys))


def _salt_bucket_count(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    if not hot_keys:
        return lit(1)
    buckets_by_key = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(
        _hash_keys(keys).isin(*hot_keys),
        try_element_at(buckets_by_key, _hash_keys(keys)),
    ).otherwise(1)


def _add_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int]
) -> DataFrame:
    # Null keys never match, so they can be spread across all partitions.
    num_buckets = _salt_bucket_count(keys, hot_keys)
    row_hash = salt_hash(df)
    salt = when(_hash_keys(keys).isNull(), row_hash).when(
        num_buckets > 1, pmod(row_hash, num_buckets)
    )
    return df.withColumn(_SALT, salt.otherwise(0))
