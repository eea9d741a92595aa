"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Each vector is randomly rotated, split into blocks of dimensions and stored in the inverted list of
its nearest centroid. A query scans its nearest list first to get a search radius, then probes the
next nearest lists. The number of probes depends on the data, so it is tuned adaptively: a sample
of queries is answered by brute force, and the search is widened until it reaches the target recall.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tallymark.functions.columns import column
from tallymark.llm.arrays import blocks
from tallymark.llm.dimension_scan import scan_inverted_list
from tallymark.llm.rows import bounded_sample
from tallymark.llm.vectors import Vectors, as_list_array, is_valid_vector
from tallymark.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

_SAMPLE_PER_LIST = 16
_KMEANS_ITERATIONS = 8
_VECTOR_BATCH_SIZE = 1024
_RESULT_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class IndexLayout:
    """The inverted list centroids and a rotation of shape ``(dimensions, blocks, block width)``."""

    centroids: np.ndarray
    rotation: np.ndarray

    def placed(self, df: DataFrame, count: int) -> DataFrame:
        """Add each ``vector``'s rotated ``blocks`` and its ``count`` nearest ``lists`` in order."""

        @arrow_udf("blocks array<array<float>>, lists array<int>")
        def rotate_and_assign(vectors: pa.Array) -> pa.Array:
            points = Vectors(vectors).directions()
            rotated = np.tensordot(points, self.rotation, 1)
            offsets = np.arange(len(points) + 1) * rotated.shape[1]
            nested = pa.ListArray.from_arrays(
                offsets, as_list_array(np.concatenate(rotated))
            )
            lists = as_list_array(_nearest_centroids(points, self.centroids, count))
            return pa.StructArray.from_arrays([nested, lists], ["blocks", "lists"])

        assigned = rotate_and_assign("vector")
        return df.withColumns({"blocks": assigned.blocks, "lists": assigned.lists})


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index of materialised ``entries`` with ``id``, ``vector``, ``blocks`` and ``list``."""

    entries: DataFrame
    layout: IndexLayout


def build_index(
    embeddings: DataFrame,
    lists: int | None = None,
    training_rows: int = 65_536,
    block_width: int = 16,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourIndex:
    """Build an IVF index, fitting the centroids on a sample of at most ``training_rows`` rows.

    The number of lists defaults to half the square root of the row count, limited by the sample
    size. Rows are dropped if their integer id is null, or if their vector is null, empty or zero,
    contains a null or non-finite value, or differs from the most common length. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    rows = materialize(_clean_embeddings(embeddings, id_column, vector_column))
    length_counts = rows.groupBy(size("vector").alias("length")).count()
    dimensions, total = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    rows = rows.filter(size("vector") == dimensions)

    sample = bounded_sample(rows, total, training_rows).toArrow()
    points = (
        Vectors(sample["vector"]).directions() if total else np.ones((1, 1), np.float32)
    )
    lists = lists or min(round(math.sqrt(total) / 2), len(points) // _SAMPLE_PER_LIST)
    layout = IndexLayout(
        _fit_centroids(points, max(lists, 1)), _random_rotation(dimensions, block_width)
    )
    entries = layout.placed(rows, 1).withColumn("list", col("lists")[0]).drop("lists")
    return NeighbourIndex(materialize(entries), layout)


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.95,
    audited_queries: int = 256,
    confidence: float = 2.1,
    rows_per_task: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, neighbour id and ``score``.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id. A
    query never matches its own id, and returns all other entries if there are fewer than ``k``.
    Queries that :func:`build_index` would drop produce no rows. ``audited_recall`` is the recall
    measured on ``audited_queries`` sampled queries; it is at least ``min_recall``.
    A higher ``confidence`` prunes candidates less aggressively.
    """
    centroids = index.layout.centroids
    queries = _clean_embeddings(queries, id_column, vector_column)
    queries = materialize(queries.filter(size("vector") == centroids.shape[1]))
    sample = bounded_sample(queries, queries.count(), audited_queries)
    true_pairs, probe_counts = _compute_ground_truth(
        index, index.layout.placed(sample, len(centroids)).toArrow(), k
    )

    # Target a higher recall to allow for wrongly pruned candidates and sampling error.
    probes = int(
        np.quantile(probe_counts or [1], (1 + min_recall) / 2, method="higher")
    )
    while True:
        results = materialize(
            _search(index, queries, k, probes, confidence, rows_per_task)
        )
        audited = results.filter(
            col("query_id").isin(list({query for query, _ in true_pairs}))
        )
        hits = true_pairs.intersection(
            map(tuple, audited.select("query_id", "id").collect())
        )
        recall = len(hits) / len(true_pairs) if true_pairs else 1.0
        _LOG.info("recall %.3f with %d of %d lists", recall, probes, len(centroids))
        if recall >= min_recall or confidence == math.inf:
            break
        confidence = math.inf if probes >= len(centroids) else 1.5 * confidence
        probes *= 2
    results = results.select("query_id", "rank", col("id").alias(id_column), "score")
    return results.withColumn("audited_recall", lit(recall))


def _clean_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = embeddings.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    rows = rows.filter(col("id").isNotNull() & is_valid_vector(col("vector")))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    def top_ids(scores: np.ndarray) -> np.ndarray:
        return (
            scores.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-scores)[:, :count]
        )

    batches = blocks(len(points), _VECTOR_BATCH_SIZE)
    return np.vstack(
        [top_ids(points[batch] @ centroids.T).astype(np.int32) for batch in batches]
    )


def _fit_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialised from the first ``count`` points."""
    centroids = points[:count]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _random_rotation(dimensions: int, block_width: int) -> np.ndarray:
    """Return a random distance-preserving transform, padded to a whole number of blocks."""
    padded_dims = math.ceil(dimensions / block_width) * block_width
    basis, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((padded_dims, dimensions))
    )
    return basis.T.astype(np.float32).reshape(dimensions, -1, block_width)


def _compute_ground_truth(
    index: NeighbourIndex, sample: pa.Table, k: int
) -> tuple[set[tuple], list[int]]:
    """Return a sample's exact (query, neighbour) pairs and the number of probes each requires."""
    sample = sample.append_column("floor", pa.array(np.full(len(sample), -np.inf)))

    def brute_force_search(batches):
        for batch in batches:
            yield from scan_inverted_list(
                sample, pa.table(batch), k, math.inf
            ).to_batches()

    exact = _top_k(index.entries.mapInArrow(brute_force_search, _RESULT_SCHEMA), k)
    pairs = (
        index.entries.join(broadcast(exact), "id")
        .select("query_id", "id", "list")
        .collect()
    )
    lists_by_query = dict(zip(sample["id"].to_pylist(), sample["lists"].to_pylist()))
    probe_counts = [
        lists_by_query[pair.query_id].index(pair.list) + 1 for pair in pairs
    ]
    return {(pair.query_id, pair.id) for pair in pairs}, probe_counts


def _search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    confidence: float,
    rows_per_task: int,
) -> DataFrame:
    sizes = dict(index.entries.groupBy("list").count().collect())
    # Probe enough lists to return k neighbours even if a query hits only the smallest ones.
    sorted_sizes = sorted(
        sizes.get(list_id, 0) for list_id in range(len(index.layout.centroids))
    )
    probes = max(probes, int(np.searchsorted(np.cumsum(sorted_sizes), k + 1)) + 1)
    assigned = materialize(index.layout.placed(queries, probes))

    def scan(rows: DataFrame, lists: Column) -> DataFrame:
        counts = (
            assigned.select(explode(lists).alias("list"))
            .groupBy("list")
            .count()
            .collect()
        )
        grid = [
            (
                list_id,
                math.ceil(count / rows_per_task),
                math.ceil(sizes[list_id] / rows_per_task),
            )
            for list_id, count in counts
            if list_id in sizes
        ]
        exploded_queries = rows.withColumn("list", explode(lists)).drop("lists")
        return _scan_lists(exploded_queries, index.entries, grid, k, confidence)

    first_pass = scan(
        assigned.withColumn("floor", lit(-math.inf)), F.slice("lists", 1, 1)
    )
    first_pass = materialize(_top_k(first_pass, k))
    thresholds = first_pass.filter(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )
    bounded = assigned.join(thresholds, "id", "left").fillna({"floor": -math.inf})
    return _top_k(
        scan(bounded, F.slice("lists", 2, probes)).union(first_pass.drop("rank")), k
    )


def _scan_lists(
    queries: DataFrame, entries: DataFrame, grid: list[tuple], k: int, confidence: float
) -> DataFrame:
    """Scan each list as a grid of tasks, pairing every query bucket with every entry bucket."""
    names = ["list", "query_shares", "entry_shares"]
    table = pa.table(list(np.array(grid, np.int32).reshape(-1, len(names)).T), names)
    grid = broadcast(queries.sparkSession.createDataFrame(table))

    def group_by_cell(rows: DataFrame, own: str, other: str):
        cells = rows.join(grid, "list").withColumn(own, pmod(F.hash("id"), f"{own}s"))
        cells = cells.withColumn(other, explode(sequence(lit(0), col(f"{other}s") - 1)))
        return cells.drop(*names[1:]).groupBy("list", "query_share", "entry_share")

    return (
        group_by_cell(queries, "query_share", "entry_share")
        .cogroup(group_by_cell(entries, "entry_share", "query_share"))
        .applyInArrow(
            lambda query_rows, entry_rows: scan_inverted_list(
                query_rows, entry_rows, k, confidence
            ),
            _RESULT_SCHEMA,
        )
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
