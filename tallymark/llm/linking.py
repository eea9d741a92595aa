"""Group near-duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallymark.operators.components import find_component_roots
from tallymark.operators.skew import skew_join
from tallymark.sources.scratch import materialize

# Spark contracts the graph to this many edges; a single task then finishes it in about 100 MB.
EDGES_PER_TASK = 1_000_000


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges ``a``-``b`` and return the smallest node in each node's component."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def with_groups(
    members: DataFrame, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``group``, the connected component of each ``node`` in ``links`` (``a``, ``b``)."""
    roots = find_component_roots(links, _find_roots_in_single_task, links_per_task)
    joined = skew_join(members, roots.withColumnRenamed("id", "node"), "node", "left")
    return materialize(
        joined.select(*members.columns, coalesce("leader", "node").alias("group"))
    )


def with_component_ids(members: DataFrame) -> DataFrame:
    """Replace ``group`` with ``component_id``, the smallest ``id`` in the group."""
    stats = members.groupBy("group").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    duplicate_groups = materialize(stats.filter(col("size") > 1).drop("size"))
    joined = skew_join(members, duplicate_groups, "group", "left")
    return joined.withColumn("component_id", coalesce("first", "id")).drop(
        "group", "first"
    )


def _find_roots_in_single_task(links: DataFrame) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if edges:
            ids, nodes = np.unique(np.concatenate(edges), return_inverse=True)
            roots = union_find(np.arange(len(ids)), *nodes.reshape(-1, 2).T)
            yield pa.record_batch({"id": ids, "leader": ids[roots]})

    return links.coalesce(1).mapInArrow(find_roots, "id bigint, leader bigint")
