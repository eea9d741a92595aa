"""Near-duplicate text detection with SimHash, using a covering code to bucket fingerprints.

Every bit string lies within the covering radius of some codeword, its home anchor. Any string
within a distance threshold of it is within radius plus threshold of that anchor. Each fingerprint
is therefore replicated to all anchors in that range, and each anchor compares its home
fingerprints with all those it received (Afrati et al., "Fuzzy joins using MapReduce", ICDE 2012).

A code over all 64 bits would need over 10,000 replicas of each fingerprint. However, two
fingerprints within Hamming distance d differ by at most d // 2 bits in one of their halves, so
each half is covered separately by the perfect Hamming code of length 31 and radius 1. For d = 3
this gives 32 replicas, spread over 134 million anchors, with no missed matches.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    col,
    explode,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallymark.functions.columns import ColumnOrName, column
from tallymark.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    chunk_by_size,
    concat_ranges,
    runs,
    rebatch_by_key,
)
from tallymark.llm.linking import union_find, with_component_ids, with_groups
from tallymark.llm.rows import document_key, pack_row, unpack_rows
from tallymark.llm.words import Words, joined, split_words, chunk_texts
from tallymark.operators.skew import skew_join
from tallymark.sources.scratch import materialize

_HASH_SEED = 42
_CODE_LENGTH = 31
_COVERING_RADIUS = 1

_COMPARISON_BATCH_SIZE = 2**20

# Less frequent halves can't overload an anchor, since only a bounded number of halves are near it.
_FREQUENT_HALF_THRESHOLD = 4


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of over half of the word shingles, counting duplicates
    and lowercasing A-Z. A text shorter than a shingle counts as one shingle. Null or blank text
    hashes to zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = (
            _compute_fingerprints(texts[chunk], shingle_words)
            for chunk in chunk_texts(texts)
        )
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return simhash(column(text))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Null and blank texts share fingerprint zero and are
    matched like any other. Duplicate rows each produce an output row, and rows with the same id
    but different texts are separate documents. Rows with a null id are grouped too, but null ids
    are skipped when choosing the component id. Other columns are ignored.
    """
    members = _cluster_documents(
        documents, shingle_words, max_distance, id_column, text_column
    )
    return with_component_ids(members.select("key.id", "node", "group")).select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept (nulls last). Exact duplicates collapse to one row.
    """
    members = _cluster_documents(
        documents, shingle_words, max_distance, id_column, text_column
    )
    min_key = min_by("key", struct(isnull("key.id"), "key"))
    canonical_keys = members.groupBy("group").agg(min_key.alias("key"))
    # Match the key types exactly so the join and the window share one shuffle of the texts.
    key = document_key(id_column, text_column).cast(
        canonical_keys.schema["key"].dataType
    )
    packed = documents.select(key.alias("key"), pack_row(documents))
    row_num = row_number().over(Window.partitionBy("key").orderBy(lit(0)))
    deduped = (
        packed.join(canonical_keys, "key")
        .withColumn("copy", row_num)
        .filter(col("copy") == 1)
    )
    return unpack_rows(deduped, {})


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, anchor_capacity: int = 4096
) -> DataFrame:
    """Build edges (``a``, ``b``) giving the same ``node`` components as all matching pairs would.

    To limit skew, an anchor with more than ``anchor_capacity`` fingerprints is salted into buckets
    of about that size, and each pair of buckets is compared in its own cell.
    """
    half_array = array(*(shiftrightunsigned("node", shift) for shift in (0, 32)))
    halves = (
        fingerprints.select("node")
        .distinct()
        .select("node", posexplode(half_array).alias("side", "half"))
        .withColumn("half", col("half").bitwiseAND(2**_CODE_LENGTH - 1))
    )
    radius = _COVERING_RADIUS + max_distance // 2
    frequent_halves = (
        halves.groupBy("side", "half")
        .count()
        .filter(col("count") >= _FREQUENT_HALF_THRESHOLD)
    )
    hot_anchors = (
        _explode_anchors(frequent_halves, radius)
        .groupBy("side", "anchor")
        .agg(ceil(F.sum("count") / anchor_capacity).alias("pieces"))
        .filter(col("pieces") > 1)
    )
    replicas = skew_join(
        _explode_anchors(halves, radius),
        materialize(hot_anchors),
        ["side", "anchor"],
        "left",
    ).fillna({"pieces": 1})
    salt = pmod(xxhash64("node"), "pieces")
    other_salt = col("other")
    cell = xxhash64(
        "side", "anchor", least(salt, other_salt), greatest(salt, other_salt)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_edges(batch, max_distance)
            for batch in rebatch_by_key(batches, "cell")
        )

    return (
        replicas.withColumn("other", explode(sequence(lit(0), col("pieces") - 1)))
        .select(cell.alias("cell"), "node", "at_home")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, fingerprint (as ``node``) and near-duplicate ``group``."""
    key = document_key(id_column, text_column)
    node = fingerprint(text_column, shingle_words)
    members = materialize(documents.select(key.alias("key"), node.alias("node")))
    return with_groups(members, build_fingerprint_edges(members, max_distance))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    text_indices = segment_ids(shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[text_indices + 1]
    )

    buffer = (
        joined(Words(words.values, words.bounds[[0, -1]]))[0].as_buffer().to_pybytes()
    )
    offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    spans = zip(offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(buffer[start:end], _HASH_SEED) for start, end in spans], "<u8"
    )

    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    bounds = lengths_to_offsets(shingle_counts)
    votes = np.array(
        [bits[a:b].sum(axis=0, dtype=np.uint32) for a, b in zip(bounds, bounds[1:])]
    )
    return np.packbits(votes > shingle_counts[:, None] // 2, bitorder="little").view(
        "<i8"
    )


def _explode_anchors(halves: DataFrame, radius: int) -> DataFrame:
    """Explode each row into one row per ``anchor`` within ``radius`` bits of its ``half``.

    A bit string's syndrome is the XOR of the positions of its set bits, and codewords have syndrome
    zero. The XOR masks that turn a half into a codeword are thus those that share its syndrome.
    """
    positions = range(1, _CODE_LENGTH + 1)
    masks_by_syndrome = [[] for _ in range(_CODE_LENGTH + 1)]
    for weight in range(radius + 1):
        for flipped in combinations(positions, weight):
            masks_by_syndrome[reduce(xor, flipped, 0)].append(
                sum(1 << pos - 1 for pos in flipped)
            )

    half, syndrome = col("half"), lit(0)
    for parity_bit in range(_CODE_LENGTH.bit_length()):
        parity_mask = sum(1 << pos - 1 for pos in positions if pos >> parity_bit & 1)
        syndrome += bit_count(half.bitwiseAND(parity_mask)) % 2 * 2**parity_bit

    mask_lookup = from_json(lit(json.dumps(masks_by_syndrome)), "array<array<bigint>>")
    return halves.withColumn("flip", explode(mask_lookup[syndrome])).select(
        *halves.drop("half").columns,
        half.bitwiseXOR(col("flip")).alias("anchor"),
        (bit_count("flip") <= _COVERING_RADIUS).alias("at_home"),
    )


def _spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare fingerprints within each cell and return a spanning forest instead of every match."""
    values = batch["node"].to_numpy()
    nodes, node_indices = np.unique(values, return_inverse=True)
    starts, sizes = runs(batch["cell"].to_numpy())
    home_rows = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
    home_cells = segment_ids(sizes)[home_rows]

    roots = np.arange(len(nodes))
    for chunk in chunk_by_size(sizes[home_cells], _COMPARISON_BATCH_SIZE):
        cells = home_cells[chunk]
        a = np.repeat(home_rows[chunk], sizes[cells])
        b = concat_ranges(starts[cells], sizes[cells])
        is_match = (
            np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= max_distance
        )
        roots = union_find(roots, node_indices[a[is_match]], node_indices[b[is_match]])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})
