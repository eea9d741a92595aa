"""Find connected components of ids linked directly or transitively by shared keys.

Uses randomized contraction, following Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020). Each iteration merges a constant fraction of the remaining ids on
average, so iterations get cheaper and even a long chain converges in O(log n) iterations.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallymark.operators.skew import skew_join
from tallymark.session import can_broadcast
from tallymark.sources.scratch import materialize, release


def build_shared_key_edges(df: DataFrame, id_col: str, key: str) -> DataFrame:
    """Connect each id to the smallest id with the same key, so n ids need only n - 1 edges."""
    members = df.select(col(id_col).alias("b"), key).dropna()
    min_ids = (
        members.groupBy(key)
        .agg(F.min("b").alias("a"), F.max("b").alias("last"))
        .filter(col("a") != col("last"))
        .drop("last")
    )
    return skew_join(members, materialize(min_ids), key).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component of each ``id`` connected to another by an edge (``a``, ``b``).

    ``cluster_id`` is the component's smallest id and ``cluster_size`` is its number of ids.
    """
    labels = find_component_roots(edges)
    components = labels.groupBy("leader").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(labels, components, "leader").drop("leader")


def find_component_roots(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Map each ``id`` connected to another to its component's root, in the ``leader`` column.

    Once at most ``finalize_threshold`` edges remain, ``finalize`` resolves their roots in one step.
    """
    leader_maps = []
    edges, num_edges = _materialize_edges(edges)
    while num_edges or not leader_maps:
        if finalize and num_edges <= finalize_threshold:
            leader_maps.append(finalize(edges))
            break
        leaders = materialize(_elect_leaders(edges, len(leader_maps)))
        prev_edges = edges
        leader_maps.append(leaders)
        edges, num_edges = _materialize_edges(
            _map_to_leaders(_map_to_leaders(edges, "a", leaders), "b", leaders, edges)
        )
        release(prev_edges)
    return _resolve_roots(leader_maps)


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    normalized = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    metrics = Observation()
    materialized = materialize(
        normalized.distinct().observe(metrics, count("*").alias("links"))
    )
    return materialized, metrics.get["links"]


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select a ``leader`` for each id from the id itself and its neighbours."""

    def priority(node: Column) -> Column:
        # The first iteration picks the smallest id, which contracts each shared key in one step.
        return xxhash64(lit(iteration), node) if iteration else node

    a = col("a")
    b = col("b")
    candidate = col("candidate")
    candidates_df = edges.select(
        explode(array(a, b)).alias("id"),
        when(priority(a) <= priority(b), a).otherwise(b).alias("candidate"),
    )
    return candidates_df.groupBy("id").agg(
        min_by(candidate, priority(candidate)).alias("leader")
    )


def _resolve_roots(leader_maps: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration leader mappings to resolve each original id to its root.

    Composing in reverse order shuffles each large table only once. Broadcastable mappings are
    deferred and applied together, since they need no shuffle.
    """
    pending: list[DataFrame] = []
    for leaders in reversed(leader_maps):
        pending.insert(0, leaders)
        if leaders is leader_maps[0] or not can_broadcast(leaders):
            pending = [
                materialize(
                    reduce(
                        lambda acc, mapping: _map_to_leaders(acc, "leader", mapping),
                        pending,
                    )
                )
            ]
    return pending[0]


def _map_to_leaders(
    df: DataFrame, id_col: str, leaders: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Replace each id in ``id_col`` with its leader, leaving unmapped ids unchanged."""
    lookup = leaders.select(col("id").alias(id_col), col("leader").alias("_next"))
    joined = skew_join(df, lookup, id_col, "left", probe)
    return joined.withColumn(id_col, coalesce("_next", id_col)).drop("_next")
