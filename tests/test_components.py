"""Tests for connected components against a pure-Python reference implementation."""

import random

import pytest

from tallymark.operators.components import connected_components, build_shared_key_edges
from tests.support import assert_rows, create_dataframe, merged_sets


@pytest.mark.parametrize("shape", ["random", "chain", "star", "loops"])
def test_connected_components_match_reference(spark, shape):
    rng = random.Random(3)
    edges = {
        "random": [
            (rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(170)
        ],
        "chain": [(node, node + 1) for node in range(2000)],
        "star": [(500, node) for node in range(300)] + [(2**63 - 1, -(2**63))],
        "loops": [(1, 1), (2, 2)],
    }[shape]
    components = [component for component in merged_sets(edges) if len(component) > 1]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows(
        connected_components(create_dataframe(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_shared_key_yields_one_edge_per_member_not_per_pair(spark, no_broadcast):
    members_df = spark.range(6000, numPartitions=8).selectExpr(
        "id", "if(id < 2000, 'k', NULL) key"
    )
    edges_df = build_shared_key_edges(members_df, "id", "key")
    assert_rows(edges_df, [(0, member) for member in range(2000)])
