"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tallymark.llm.linking import with_component_ids, with_groups
from tallymark.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_dataframe, merged_sets, collect_rows


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def simhash(text):
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = merged_sets(
        [*brute_force_near_pairs(fingerprints, 3), *zip(fingerprints, fingerprints)]
    )
    component_ids = {
        fingerprint: min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups
        for fingerprint in group
    }
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, no_broadcast):
    original = generate_text(1, 400).split()
    edited = [
        " ".join([*original[:i], "NEW", *original[i + 1 :]]) for i in range(0, 400, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        generate_text(2, 30_000),
        *(generate_text(seed, 50) for seed in range(3, 30)),
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, "ONE"),
        (None, "alone"),
    ]
    expected = expected_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5
    assert_rows(near_duplicate_groups(make_documents(spark, rows)), expected)


@pytest.mark.parametrize(
    ("distance", "capacity"), [(0, 4096), (1, 4096), (3, 4096), (3, 8), (5, 64)]
)
def test_fingerprint_edges_preserve_connected_components(spark, distance, capacity):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(300):
        bits = rng.getrandbits(64)
        flip_positions = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints |= {
            to_signed_int64(bits),
            to_signed_int64(bits ^ sum(1 << position for position in flip_positions)),
        }
    fingerprints |= {rng.getrandbits(16) << 32 | 12345 for _ in range(100)}
    nodes = create_dataframe(spark, zip(fingerprints), "node bigint")
    actual = merged_sets(
        collect_rows(build_fingerprint_edges(nodes, distance, capacity))
    )
    expected = merged_sets(brute_force_near_pairs(fingerprints, distance))
    assert set(map(frozenset, actual)) == set(map(frozenset, expected))


def test_a_graph_too_large_for_one_task_is_contracted_first(spark):
    node_ids = random.Random(0).sample(range(200), 200)
    edges = create_dataframe(
        spark, [*zip(node_ids[:149], node_ids[1:150])], "a bigint, b bigint"
    )
    members = create_dataframe(spark, zip(node_ids, node_ids), "id bigint, node bigint")
    result_df = with_component_ids(with_groups(members, edges, links_per_task=40))
    connected_ids = set(node_ids[:150])
    assert_rows(
        result_df.select("id", "component_id"),
        [(i, min(connected_ids) if i in connected_ids else i) for i in node_ids],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a b c"),
        (4, "A b  c"),
        (4, "A b  c"),
        (9, "a b c"),
        (2, None),
        (1, ""),
        (None, "x"),
    ]
    documents = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(4, "A b  c", "theirs"), (1, "", "theirs"), (None, "x", "theirs")],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(make_documents(spark, [])), [])
