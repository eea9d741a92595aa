"""k-means clustering that refines an initial cluster assignment.

MLlib's estimator initializes centroids randomly, so its result depends on the partitioning and
may contain fewer clusters than requested. Starting from a known assignment makes runs
reproducible, and the within-cluster variance never exceeds that of the initial assignment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
    var_pop,
)


def standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``; constant features become 0."""
    moments = df.agg(*(struct(avg(f), stddev_pop(f)) for f in features)).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.01,
    max_iterations: int = 300,
) -> Column:
    """Assign each point to a cluster from 0 to ``k - 1`` using Lloyd's algorithm.

    Starting from ``initial_assignment``, each iteration runs one aggregation that returns one row
    per cluster. The algorithm converges when the fraction of points closer to another centroid
    than to their own is at most ``tolerance``. An empty cluster is reseeded with an extreme point
    of the cluster with the largest sum of squared errors.
    """
    aggregates = [
        count("*").alias("size"),
        count_if(col("number") != col("previous")).alias("arrivals"),
        array(*map(avg, features)).alias("mean"),
        (count("*") * sum(map(var_pop, features))).alias("spread"),
    ]

    def summarize(assignment: Column, previous: Column) -> list[Row]:
        assigned = points.select(
            *features, assignment.alias("number"), previous.alias("previous")
        )
        return sorted(assigned.groupBy("number").agg(*aggregates).collect())

    assignment, clusters = initial_assignment, summarize(
        initial_assignment, initial_assignment
    )
    if not clusters:
        return initial_assignment
    num_points = sum(cluster.size for cluster in clusters)
    for _ in range(max_iterations):
        centroids = {cluster.number: cluster.mean for cluster in clusters}
        max_sse_cluster = max(clusters, key=lambda cluster: cluster.spread)
        reseed = len(centroids) < k and max_sse_cluster.spread > 0
        if reseed:
            members = points.filter(assignment == max_sse_cluster.number).select(
                *features
            )
            centroids[min(set(range(k)) - set(centroids))] = members.orderBy(
                *features
            ).first()
        new_assignment = _nearest_centroid(features, centroids)
        clusters = summarize(new_assignment, assignment)
        if (
            not reseed
            and sum(cluster.arrivals for cluster in clusters) <= tolerance * num_points
        ):
            return assignment
        assignment = new_assignment
    raise RuntimeError(f"the clusters are still moving after {max_iterations} passes")


def _nearest_centroid(
    features: Sequence[str], centroids: Mapping[int, Sequence[float]]
) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - {value!r}D, 2)" for name, value in zip(features, centroid)
        )

    candidates = ", ".join(
        f"struct({squared_distance_sql(c)}, {n} AS number)"
        for n, c in centroids.items()
    )
    return expr(f"array_min(array({candidates})).number")
