"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tablewright.llm import embedding_dedup
from tablewright.llm.embedding_dedup import (
    CrossPolytopeConfig,
    find_similar_vectors,
    rotate,
)
from tests.llm.graphs import find_connected_components
from tests.llm.samples import with_clashing_columns
from tests.support import NAN, assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_rotation_preserves_norms_and_angles():
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (3, 16, 1))
    matrix = rotate(np.eye(16), signs)
    np.testing.assert_allclose(matrix @ matrix.T, np.eye(16), atol=1e-12)
    assert np.abs(matrix).max() < 0.9


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_recall_at_threshold_and_multiprobe_gain(dimensions):
    rng = np.random.default_rng(dimensions)
    config = CrossPolytopeConfig()
    vectors = rng.normal(size=(2000, dimensions))
    collisions = config.codes(vectors)[:, :, :1] == config.codes(
        rotate_vectors(vectors, 0.98, rng)
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.999
    assert collisions.any(axis=2).mean() > 1.4 * collisions[:, :, 0].mean()


@pytest.mark.parametrize("block_rows", [16, 512])
def test_neighbor_counts_and_components_match_brute_force(table, request, block_rows):
    if block_rows < 512:
        request.getfixturevalue("no_broadcasts")
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(200, 48))
    neighbors = (
        rotate_vectors(
            base_vectors[:100], rng.choice([0.9799, 0.9801, 0.999], 100), rng
        )
        * 7
    )
    cluster = rotate_vectors(
        np.tile(base_vectors[100], (120, 1)), rng.uniform(0.975, 1, 120), rng
    )
    vectors = np.vstack([base_vectors, neighbors, cluster, cluster[:5], cluster[:5]])
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    ids = rng.permutation(len(vectors))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (id_, n, roots[id_], roots[id_] == id_)
        for id_, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]
    df = table(VECTORS_SCHEMA, zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    assert_rows(
        find_similar_vectors(df, label_column="label", block_rows=block_rows), expected
    )


def test_large_dense_cluster_is_counted_without_pairwise_comparisons(
    spark, table, monkeypatch
):
    rng = np.random.default_rng(2)
    rows_compared = spark.sparkContext.accumulator(0)
    map_tiles = embedding_dedup.map_tiles

    def map_tiles_spy(members, compare, *args):
        return map_tiles(
            members, lambda tile: rows_compared.add(len(tile)) or compare(tile), *args
        )

    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    cluster = rotate_vectors(np.tile(rng.normal(size=64), (500, 1)), 0.998, rng)
    vectors = np.vstack([cluster, rng.normal(size=(1000, 64))]).tolist()
    result = find_similar_vectors(
        table(VECTORS_SCHEMA, [(id_, vector, 0) for id_, vector in enumerate(vectors)])
    )
    assert_rows(
        result,
        [
            (id_, 499, 0, id_ == 0) if id_ < 500 else (id_, 0, id_, True)
            for id_ in range(1500)
        ],
    )
    assert rows_compared.value < 2 * len(vectors)


def test_edge_case_vectors(table):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, math.inf]] * 2
    rows = [(id_, vector, 0) for id_, vector in enumerate(invalid)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [
        (14, [1.0, 2.0, 0.0], 0),
        (15, [-1.0, -2.0], 0),
        (16, [5.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    parallel = [
        (20, [1.0, 2.0], 0),
        (20, [1.0, 2.0], 0),
        (21, [1e300, 2e300], 0),
        (22, [1e-300, 2e-300], 0),
    ]
    result = find_similar_vectors(
        with_clashing_columns(table(VECTORS_SCHEMA, rows + parallel)),
        label_column="label",
    )
    singletons = [(id_, 0, id_, True) for id_, _, _ in rows]
    assert_rows(
        result, singletons + [(id_, 3, 20, id_ == 20) for id_, _, _ in parallel]
    )


def test_empty_input_returns_no_rows(table):
    assert find_similar_vectors(table(VECTORS_SCHEMA, [])).collect() == []
