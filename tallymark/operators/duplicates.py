"""Find and count duplicate keys and rows. Null keys are treated as equal throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, to_json, unhex, xxhash64

from tallymark.functions.arithmetic import total
from tallymark.functions.columns import column
from tallymark.operators.skew import build_skewed_group_filter, estimate_num_partitions
from tallymark.session import can_broadcast
from tallymark.sources.scratch import materialize


def sum_duplicates(count_col: str = "row_count") -> Column:
    """Return an aggregate over group sizes that counts the rows beyond the first in each group."""
    return total(col(count_col) - 1)


def count_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the ``row_count`` for each key."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return count_by_key(df, *keys).filter(col("row_count") > 1)


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows with duplicate keys.

    Counting key hashes first is much cheaper than shuffling whole rows that turn out to be unique.
    If the duplicate hashes can be broadcast, false positives are rare; otherwise all rows are
    returned.
    """
    hashed = df.withColumn("_hash", xxhash64(column(key)))
    duplicate_hashes = materialize(find_duplicate_keys(hashed, "_hash").select("_hash"))
    if not can_broadcast(duplicate_hashes):
        return df
    return hashed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")


def count_duplicate_key_variants(df: DataFrame, key: str) -> DataFrame:
    """Count the row ``variants`` per duplicate key: 1 for exact duplicates, more for conflicts."""
    return (
        count_by_key(find_duplicate_candidates(df, key), *df.columns)
        .groupBy(col(key).alias("key_value"))
        .agg(
            F.sum("row_count").alias("row_count"),
            (F.sum("row_count") - 1).alias("surplus_rows"),
            count("*").alias("variants"),
        )
        .filter(col("surplus_rows") > 0)
    )


def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate only the rows that have too many copies to fit in one partition.

    The result can then be shuffled by row content. Unlike a full ``distinct``, the map tasks
    only need to keep those few hot rows in memory.
    """
    is_hot = build_skewed_group_filter(df, df.columns)
    return (
        df if is_hot is None else df.filter(~is_hot).union(df.filter(is_hot).distinct())
    )


def find_new_rows(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Return at least one copy of each row not in ``seen``, which must have the same columns."""
    if can_broadcast(df):
        # Intersect first so that checking a small input does not shuffle all of ``seen``.
        return df.subtract(seen.intersect(df))
    # Struct comparison is null-safe. The hash is the first join key because it sorts faster.
    row_struct = struct(*map(column, df.columns))
    keys = {"_hash": xxhash64(row_struct), "_row": row_struct}
    num_partitions = estimate_num_partitions(df.union(seen))
    incoming, existing = (
        side.select(*keys.values()).toDF(*keys).repartition(num_partitions, *keys)
        for side in (df, seen)
    )
    return incoming.join(existing, list(keys), "left_anti").select("_row.*")


def select_from_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct().select(columns)`` efficiently for tables with long strings.

    Unselected string columns are only needed to distinguish rows, so they are replaced with a
    single SHA-256 digest before the shuffle.
    """
    hash_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in columns
    ]
    digest = unhex(sha2(to_json(struct(*hash_cols)), 256))
    return df.withColumn("_digest", digest).drop(*hash_cols).distinct().select(*columns)
