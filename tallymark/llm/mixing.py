"""Mix sources according to target weights, using only DataFrame operations.

A source first contributes as many complete epochs as fit its target. The rest is a weighted sample
without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006):
each document gets an exponentially distributed key divided by its quality, and documents are
selected in key order until their cumulative size reaches the remainder of the target.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallymark.functions.columns import ColumnOrName, column
from tallymark.llm.rows import pack_row, hash_uniform, unpack_rows
from tallymark.operators.ranking import with_row_numbers, with_running_total
from tallymark.operators.skew import skew_join
from tallymark.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-9


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name; the ``None`` key matches documents with a null source."""
    weight = coalesce(
        *(
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ),
        lit(float(default)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(*cycle: float) -> Weights:
    """Assign weights to sources round-robin, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_numbers(sources, [asc_nulls_last("source")], "place")
        index = ((col("place") - 1) % len(cycle)).cast("int")
        return numbered.withColumn("weight", lit(list(map(float, cycle)))[index]).drop(
            "place"
        )

    return assign_weights


def prose_ratio(text: ColumnOrName) -> Column:
    """Return the fraction of characters that are letters or whitespace, a simple quality weight."""
    non_prose_count = regexp_count(column(text), lit(r"[^a-z\s\p{L}\p{M}]"))
    return 1 - try_divide(non_prose_count, length(column(text)))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    size: ColumnOrName,
    quality: ColumnOrName,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``copies`` (how often a row appears in the mix), ``source_size`` and ``target``.

    A budget of ``budget_share`` times the corpus size is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Documents are never split, so a source misses its target by at most half a document. The result
    is deterministic for a given seed.

    Null sources are treated as one source. A source without a positive weight or size contributes
    nothing. A null or negative size counts as 0. Rows with null, NaN or non-positive quality are
    sampled last. Rows with the same id (including null), size and quality tie and are selected or
    skipped together. Other columns pass through unless an added column overwrites them.
    """
    size = greatest(column(size).cast("bigint"), lit(0))
    quality = greatest(
        nanvl(column(quality).cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    key = (-log(hash_uniform(lit(seed), column(id_column), size)) / quality).alias(
        "key"
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct(column(source_column).alias("source")).alias("origin")

    sample_keys = materialize(documents.select(join_key, size.alias("size"), key))
    sources = sample_keys.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(weights(sources.withColumn("source", col("origin.source"))))
    targets = _compute_source_targets(sources, budget_share, max_epochs)
    plan = materialize(
        targets.join(_find_cutoff_keys(sample_keys, targets), "origin", "left")
    )

    rows = documents.select(join_key, key, pack_row(documents))
    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    return unpack_rows(
        skew_join(rows, plan, "origin", "left", probe=sample_keys),
        {
            "source_size": col("source_size"),
            "target": col("target"),
            "copies": (col("epochs") + is_sampled.cast("int")).cast("int"),
        },
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: ColumnOrName,
    quality: ColumnOrName,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Apply :func:`plan_mix` and return each input row, unchanged, ``copies`` times."""
    rows = documents.select(
        column(id_column).alias("doc_id"),
        column(source_column).alias("source"),
        column(size).alias("size"),
        column(quality).alias("quality"),
        pack_row(documents),
    )
    plan = plan_mix(rows, weights, "size", "quality", budget_share, max_epochs, seed)
    return unpack_rows(plan.select("row", explode(array_repeat(lit(0), "copies"))), {})


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into complete ``epochs`` and a ``remainder``."""
    size = col("source_size")
    weight = col("weight")
    budget = budget_share * (sources.agg(F.sum(size)).first()[0] or 0)
    cap = size * float(max_epochs)

    # Redistribute the remaining budget among uncapped sources until no more reach their cap.
    per_weight, prev_num_capped = 0.0, -1
    while True:
        capped = cap < weight * per_weight
        num_capped, allocated, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(
                count_if(capped), F.sum(when(capped, cap)), F.sum(when(~capped, weight))
            )
            .first()
        )
        if num_capped <= prev_num_capped:
            break
        prev_num_capped = num_capped
        per_weight = (
            (budget - (allocated or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )

    target = when(weight > 0, least(cap, weight * per_weight)).otherwise(0.0)
    epochs = zeroifnull(floor(try_divide(target, size)))
    return sources.select(
        "origin",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _find_cutoff_keys(sample_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source with a remainder, find the key whose cumulative size is closest to it."""
    unfilled = targets.filter(col("remainder") > 0).select("origin", "remainder")
    running_totals = with_running_total(
        skew_join(sample_keys, unfilled, "origin"),
        [col("key")],
        col("size"),
        "sum",
        ["origin"],
    )
    selected = running_totals.filter(col("sum") - col("size") / 2 <= col("remainder"))
    return selected.groupBy("origin").agg(F.max("key").alias("last_key"))
