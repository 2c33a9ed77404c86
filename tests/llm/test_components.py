"""Test connected components and per-bucket spanning edges against union-find over all pairs."""

import random
from itertools import combinations, pairwise

import numpy as np

from tablewright.llm.buckets import find_spanning_edges
from tablewright.llm.components import connected_components
from tests.llm.graphs import find_connected_components


def test_chain_star_and_random_graphs_match_union_find(table, no_broadcasts):
    rng = random.Random(2)
    chain = pairwise(rng.sample(range(30), 30))
    star = [(999, leaf) for leaf in range(500, 900)]
    edges = [
        *chain,
        *star,
        *((rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(120)),
        (7, 7),
        star[0],
    ]
    expected = {
        node: root
        for node, root in find_connected_components(range(1000), edges).items()
        if node != root
    }
    result = connected_components(
        table("a bigint, b bigint", [*edges, (None, 3)])
    ).collect()
    assert sorted(map(tuple, result)) == sorted(expected.items())


def test_empty_edge_list_returns_no_components(table):
    assert connected_components(table("a bigint, b bigint", [])).collect() == []


def test_large_bucket_preserves_connectivity_with_few_comparisons(spark, table):
    duplicates = [0] * 1500
    chain = range(1, 12)
    outliers = [100, 101, 200, 300, 301, 302]
    values = [*duplicates, *chain, *outliers]
    random.Random(1).shuffle(values)
    comparisons = spark.sparkContext.accumulator(0)

    def build_matcher(payloads):
        numbers = np.array(payloads.to_pylist(), dtype=int)

        def is_match(row, candidates):
            comparisons.add(len(candidates))
            return abs(numbers[candidates] - numbers[row]) <= 1

        return is_match

    members = table(
        "bucket bigint, id bigint, payload string",
        [(5, id_, str(n)) for id_, n in enumerate(values)],
    )
    edges = find_spanning_edges(members, build_matcher, block_rows=100).collect()
    ids = range(len(values))
    all_edges = [
        (a, b) for a, b in combinations(ids, 2) if abs(values[a] - values[b]) <= 1
    ]
    assert find_connected_components(ids, edges) == find_connected_components(
        ids, all_edges
    )
    assert len(edges) < 3 * len(values) and comparisons.value < 30 * len(values)
