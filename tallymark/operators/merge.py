"""Upsert full-row change records into a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from tallymark.operators.reports import union_with_label
from tallymark.operators.skew import skew_join
from tallymark.sources.scratch import materialize


def upsert(
    target: DataFrame, changes: DataFrame, key: str, sequence_cols: Sequence[str]
) -> DataFrame:
    """Upsert the latest change for each key into ``target``, replacing that key's existing rows.

    ``sequence_cols`` define the order of changes. The target has them too, null on rows that have
    never changed. Existing rows are compared with incoming ones, so a late-arriving older change
    overwrites nothing, and the upsert is idempotent and independent of arrival order. Changes with
    a null key are ignored. The added ``action`` column is ``inserted``, ``updated`` or ``kept``.

    The comparison needs only the target's key and sequence columns; its full rows are read once.
    """
    value_cols = [
        name for name in target.columns if name != key and name not in sequence_cols
    ]
    versions = {
        False: target.select(key, *sequence_cols),
        True: changes.select(*target.columns),
    }
    action = when(col("_all_incoming"), "inserted").otherwise("updated").alias("action")
    latest_changes = materialize(
        union_with_label("_incoming", versions)
        .dropna(subset=key)
        .groupBy(key)
        .agg(
            F.max(struct(*sequence_cols, "_incoming", *value_cols)).alias("_newest"),
            bool_and("_incoming").alias("_all_incoming"),
        )
        .filter("_newest._incoming")
        .select(key, "_newest.*", action)
        .drop("_incoming")
    )
    unchanged = skew_join(target, latest_changes.select(key), key, "left_anti")
    return unchanged.withColumn("action", lit("kept")).unionByName(latest_changes)
