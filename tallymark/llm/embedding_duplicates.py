"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated first. Each label's remaining vectors are hash-partitioned into
shards of bounded size, and each shard's index is built once and materialized. Every pair of shards
within a label gets its own task, in which one shard queries the other. A task widens its beam until
a recall check against brute force passes, verifies each match in double precision, and returns link
counts and a spanning forest instead of the pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallymark.functions.columns import column
from tallymark.llm.arrays import blocks, lengths_to_offsets
from tallymark.llm.hnsw import HnswGraph, build_graph
from tallymark.llm.linking import union_find, with_component_ids, with_groups
from tallymark.llm.vectors import (
    Vectors,
    as_list_array,
    as_matrix,
    is_valid_vector,
    paired_dot_products,
)
from tallymark.operators.skew import skew_join
from tallymark.sources.scratch import materialize

# Also traverse points this far below the threshold, to find matches only reachable through them.
_SEARCH_MARGIN = 0.03

_RECALL_SAMPLE_SIZE = 200

# High-dimensional vectors get smaller shards, so that two shards always fit in a task's memory.
_ELEMENTS_PER_SHARD = 2**23


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    min_recall: float = 0.995,
    shard_size: int = 32_768,
    degree: int = 16,
    beam: int = 32,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their labels are equal and their cosine similarity is at least ``threshold``;
    with no label column, all rows are compared. ``n_links`` counts directly linked rows.
    ``component_id`` is the smallest id in the connected component, and that row is kept. There are
    no false positives, and each task reaches at least ``min_recall`` on its test queries.

    A row has no links if its label is null, or its vector is null, empty or zero or contains a null
    or non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to
    each other and get the same result. A row with a null id can be linked but is never kept. Other
    columns are ignored.
    """
    vector = column(vector_column)
    label = lit(0) if label_column is None else column(label_column)
    blocking_key = struct(label.alias("label"), size(vector).alias("dimensions"))
    content_hash = struct(
        *(xxhash64(lit(seed), blocking_key, vector) for seed in (0, 1))
    )
    rows = embeddings.select(
        column(id_column).alias("id"),
        blocking_key.alias("family"),
        vector.alias("vector"),
        when(is_valid_vector(vector) & label.isNotNull(), content_hash).alias(
            "content"
        ),
    )
    nodes = materialize(
        rows.dropna(subset="content")
        .groupBy("content", "family")
        .agg(any_value("vector").alias("vector"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    shards = _build_shard_indexes(nodes, shard_size, degree, beam)
    matches = materialize(_query_shards(shards, threshold, min_recall, beam))

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    linked_nodes = nodes.join(link_counts, "node", "left").select(
        "content", "node", n_links
    )
    linked_nodes = with_groups(
        materialize(linked_nodes.filter(col("n_links") > 0)),
        matches.select(col("node").alias("a"), col("root").alias("b")),
    )
    members = skew_join(
        materialize(rows.select("id", "content")), linked_nodes, "content", "left"
    )
    return with_component_ids(members).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        coalesce(col("id") == col("component_id"), lit(False)).alias("kept"),
    )


def tune_beam_width(
    graph: HnswGraph,
    queries: np.ndarray,
    threshold: float,
    min_recall: float,
    beam: int,
) -> int:
    """Double the beam width until recall reaches ``min_recall`` on two sets of test queries.

    One set is a sample of the real queries. These may have no matches at all, so the other is
    synthetic: indexed points rotated until their similarity to the original is just above the
    threshold.
    """
    rng = np.random.default_rng(0)
    sample = queries[rng.permutation(len(queries))[:_RECALL_SAMPLE_SIZE]]
    base_points = graph.points[rng.permutation(len(graph.points))[:_RECALL_SAMPLE_SIZE]]
    orthogonal = rng.standard_normal(base_points.shape, np.float32)
    orthogonal -= base_points * (orthogonal * base_points).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    angle = 0.99 * np.arccos(np.clip(threshold, -1, 1))
    rotated = (np.cos(angle) * base_points + np.sin(angle) * orthogonal).astype(
        np.float32
    )

    for test_set in (rotated, sample):
        similarities = (
            test_set[batch] @ graph.points.T for batch in blocks(len(test_set), 32)
        )
        n_expected = sum(np.count_nonzero(block >= threshold) for block in similarities)
        while n_expected and beam < len(graph.points):
            n_found = sum(
                np.count_nonzero(
                    paired_dot_products(test_set, query_idx, graph.points, nodes)
                    >= threshold
                )
                for query_idx, nodes in graph.within(
                    test_set, threshold - _SEARCH_MARGIN, beam
                )
            )
            if n_found >= min_recall * n_expected:
                break
            beam *= 2
    return beam


def _build_shard_indexes(
    nodes: DataFrame, shard_size: int, degree: int, beam: int
) -> DataFrame:
    """Return each node with its ``shard``, ``position`` in that shard and ``neighbours`` per layer."""
    capacity = least(
        lit(shard_size), ceil(_ELEMENTS_PER_SHARD / col("family.dimensions"))
    )
    shard_counts = nodes.groupBy("family").agg(
        ceil(count("*") / capacity).alias("shards")
    )
    sharded = skew_join(nodes, materialize(shard_counts), "family").select(
        "family",
        "shards",
        pmod(xxhash64("content"), "shards").alias("shard"),
        F.hash("content").cast("bigint").alias("position"),
        "node",
        "copies",
        "vector",
    )

    def build_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("position").drop_columns("position")
        layers = build_graph(Vectors(shard["vector"]).directions(), degree, beam).layers
        node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = as_list_array(
            np.vstack(layers)[np.argsort(node_idx, kind="stable")]
        )
        neighbours = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(node_idx)), adjacency
        )
        positions = pa.array(np.arange(len(shard)))
        return shard.append_column("position", positions).append_column(
            "neighbours", neighbours
        )

    schema = StructType(
        [*sharded.schema, *StructType.fromDDL("neighbours array<array<int>>")]
    )
    return materialize(
        sharded.groupBy("family", "shard").applyInArrow(build_index, schema)
    )


def _query_shards(
    shards: DataFrame, threshold: float, min_recall: float, beam: int
) -> DataFrame:
    """Query each shard against only itself and lower-numbered shards, as links are symmetric."""
    shard = col("shard")
    pair_keys = ["family", "asked", "asking"]
    graphs = shards.withColumn("asked", shard).withColumn(
        "asking", explode(sequence(shard, col("shards") - 1))
    )
    queries = shards.filter(shard > 0).select(
        col("family").alias("family"),
        explode(sequence(lit(0), shard - 1)).alias("asked"),
        shard.alias("asking"),
        *(col(name).alias(name) for name in ("node", "copies", "vector")),
    )
    search = partial(
        _search_shard, threshold=threshold, min_recall=min_recall, beam=beam
    )
    return (
        graphs.groupBy(*pair_keys)
        .cogroup(queries.groupBy(*pair_keys))
        .applyInArrow(
            lambda left, right: search(left, right), "node long, root long, links long"
        )
    )


def _search_shard(
    shard: pa.Table, visitors: pa.Table, threshold: float, min_recall: float, beam: int
) -> pa.Table:
    """Return the linked row count and component ``root`` of each node matched in this shard pair.

    ``visitors`` holds the queries from the other shard. If it is empty, the shard queries itself.
    """
    shard = shard.sort_by("position")
    index_vectors = Vectors(shard["vector"])
    neighbours = shard["neighbours"].combine_chunks()
    adjacency = as_matrix(neighbours.flatten())
    n_layers = neighbours.value_lengths().to_numpy()
    starts = lengths_to_offsets(n_layers)[:-1]
    layers = [
        adjacency[starts[n_layers > level] + level] for level in range(n_layers.max())
    ]
    graph = HnswGraph(index_vectors.directions(), layers)

    self_join = not len(visitors)
    queries, offset = (
        (index_vectors, 0) if self_join else (Vectors(visitors["vector"]), len(shard))
    )
    nodes, copies = (
        np.concatenate([shard[name].to_numpy(), visitors[name].to_numpy()])
        for name in ("node", "copies")
    )
    unit_queries = queries.directions()
    beam = tune_beam_width(graph, unit_queries, threshold, min_recall, beam)

    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for query_idx, match_idx in graph.within(
        unit_queries, threshold - _SEARCH_MARGIN, beam, self_join
    ):
        is_canonical = match_idx < query_idx + offset
        query_idx = query_idx[is_canonical]
        match_idx = match_idx[is_canonical]
        verified = queries.cosines(query_idx, index_vectors, match_idx) >= threshold
        a = query_idx[verified] + offset
        b = match_idx[verified]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_find(roots, a, b)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
