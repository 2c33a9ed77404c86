"""Tests for k-means with small inputs, duplicates, outliers and repartitioning, and for persisting fitted steps."""

import numpy as np
import pytest

from tablewright.errors import NotConvergedError
from tablewright.operators import kmeans
from tablewright.operators.encoding import fit_one_hot
from tablewright.operators.missing import fit_imputer
from tablewright.operators.persistence import apply_steps, load_steps, save_steps
from tablewright.operators.regression import fit_line
from tablewright.operators.scaling import fit_quantile, fit_standard
from tablewright.sources.versions import VersionedFolder
from tests import brute_force
from tests.support import NAN, assert_rows

XY = ["x", "y"]
CORNERS = [(0, 0), (0, 2), (10, 0), (10, 2)]


def test_fit_from_centroids_keeps_centroid_of_empty_cluster(table):
    model = kmeans.fit_from_centroids(
        table("x int, y int", CORNERS), XY, [[10, 0], [99, 99], [0, 0]]
    )
    assert model == kmeans.KMeansModel(
        XY, [[10, 1], [99, 99], [0, 1]], [2, 0, 2], [2, 0, 2]
    )


def test_fit_from_centroids_reports_last_assignment_at_max_iterations(table):
    points = np.random.default_rng(9).random((200, 2))
    model = kmeans.fit_from_centroids(
        table("x double, y double", points.tolist()), XY, points[:3], max_iterations=2
    )
    centroids, labels = brute_force.run_lloyd(points, points[:3], limit=2)
    np.testing.assert_allclose(model.centroids, centroids)
    assert model.sizes == np.bincount(labels).tolist()
    assert model.inertia == pytest.approx(((points - centroids[labels]) ** 2).sum())


def test_unseen_rows_get_nearest_cluster_or_null_if_incomplete(table):
    model = kmeans.fit_kmeans(table("x int, y int", CORNERS), XY, 2)
    labelled = model.overlay(
        table("x double, y int", [(9.0, 9), (5.0, 1), (NAN, 1), (1.0, None)]),
        centroid_x="x",
    )
    assert_rows(
        labelled.drop(*XY), [(1, 10), (0, 0), (None, None), (None, None)], ordered=True
    )


def test_cluster_count_is_capped_at_distinct_point_count(table):
    model = kmeans.fit_kmeans(
        table("x double, y double", [(0.1, 0.7)] * 50_000 + [(0.1, 0.8), (NAN, 0.0)]),
        XY,
        5,
    )
    assert model == kmeans.KMeansModel(
        XY, [[0.1, 0.7], [0.1, 0.8]], [50_000, 1], [0, 0]
    )


def test_fit_without_complete_rows_yields_no_clusters(table):
    model = kmeans.fit_kmeans(table("x int, y int", [(None, 1)]), XY, 3)
    assert_rows(
        model.overlay(table("x int, y int", [(1, 1)]), centroid_x="x"),
        [(1, 1, None, None)],
    )


def test_single_outlier_gets_its_own_cluster(spark):
    df = spark.range(200_000).selectExpr(
        "if(id = 12345, 1e6, sin(id)) AS x", "cos(id * 3) AS y"
    )
    assert kmeans.fit_kmeans(df, XY, 3).sizes[-1] == 1


@pytest.mark.parametrize("strays", [(1e6, 2000), (1e12, 1e9, 1e6, 1e4, 2000)])
def test_outliers_of_different_magnitudes_get_separate_clusters(spark, strays):
    outlier_clauses = " ".join(
        f"WHEN {index} THEN {value}D" for index, value in enumerate(strays)
    )
    df = spark.range(200_000).selectExpr(
        f"CASE id {outlier_clauses} ELSE sin(id) END AS x", "cos(id * 3) AS y"
    )
    assert kmeans.fit_kmeans(df, XY, len(strays) + 1).sizes == [
        200_000 - len(strays),
        *[1] * len(strays),
    ]


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(NotConvergedError):
        kmeans.fit_many(
            spark.range(5000).selectExpr("sin(id) AS x", "cos(id * 1.7) AS y"),
            {0: (XY, 5)},
            tolerance=0,
        )


def test_clusters_are_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "sin(id) AS x", "cos(id * 1.7) * sin(id * 0.3) AS y"
    )
    first, second = (
        kmeans.fit_kmeans(input_df, XY, 6)
        for input_df in (df.coalesce(1), df.orderBy("x").repartition(11))
    )
    assert first.sizes == second.sizes
    np.testing.assert_allclose(first.centroids, second.centroids, atol=1e-12)


def test_save_and_load_steps_round_trip(spark, table, tmp_path):
    df = table(
        "x double, y double, kind string",
        [(0.1, 1 / 3, "é"), (0.7, 2.0, "b"), (None, 9.0, None)],
    )
    steps = [
        fit_imputer(df, {"x": None}),
        fit_one_hot(df, "kind"),
        fit_standard(df, ["x"]),
        fit_quantile(df, ["y"]),
        fit_line(df, "x", "y"),
        kmeans.fit_kmeans(df, XY, 2),
    ]
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        load_steps(folder)
    save_steps(folder, steps)
    assert load_steps(folder) == steps
    assert (
        apply_steps(df, load_steps(folder))
        .dropna(subset=["prediction", "cluster"])
        .count()
        == 3
    )
