"""Test that clustering jobs converge to near-optimal clusters and assign each row to its nearest centroid."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.persistence import load_steps
from tablewright.plans import segmentation
from tablewright.plans.segmentation import PETAL_FEATURES, PETAL_AND_SEPAL_FEATURES
from tablewright.plans.vocabulary import AGE_AND_INCOME_COLUMNS, FLOWER_FEATURES
from tablewright.sources.versions import get_output_folder
from tests import brute_force
from tests.brute_force import (
    check_clustering,
    check_labels,
    minmax_scale,
    squared_distances,
)
from tests.support import assert_rows, run_reference_query


def to_feature_matrix(pdf: pd.DataFrame, columns) -> np.ndarray:
    return pdf[list(columns)].astype(float).dropna().to_numpy()


def check_sweep(
    result: pd.DataFrame, group_column: str, feature_matrices: dict[str, np.ndarray]
) -> None:
    for (name, k), clusters in result.sort_values("cluster").groupby(
        [group_column, "k"]
    ):
        centroids = clusters.filter(like="centroid_").dropna(axis=1).to_numpy()
        sizes, inertia = check_clustering(feature_matrices[name], centroids, k)
        assert list(clusters.cluster) == list(range(k))
        assert list(clusters.n) == list(sizes)
        assert list(clusters.inertia) == pytest.approx([inertia] * k)


def test_segment_customers(spark, data_dir, tmp_path):
    customers = run_reference_query(data_dir, "mall_customers").dropna(
        subset=AGE_AND_INCOME_COLUMNS
    )
    result = segmentation.segment_customers(
        spark, data_dir, output_dir=tmp_path
    ).toPandas()
    pdf = result.merge(customers, validate="1:1")
    assert len(pdf) == len(result) == len(customers)
    assert pdf.split.value_counts().to_dict() == brute_force.expected_split_sizes(
        len(pdf)
    )
    assert list(pdf.male) == list(pdf.gender == "Male")
    raw = to_feature_matrix(pdf, AGE_AND_INCOME_COLUMNS)
    train_mask = pdf.split == "train"
    points = minmax_scale(raw, raw[train_mask])
    np.testing.assert_allclose(pdf[["age_scaled", "income_scaled"]], points)
    centroids = check_labels(pdf, points, ["centroid_age", "centroid_income"])
    sizes, _ = check_clustering(points[train_mask], centroids, 3)
    stored = (
        get_output_folder(spark, tmp_path, "segment_centroids").read().drop("inertia")
    )
    assert_rows(stored, zip(range(3), sizes.tolist(), *centroids.T))


def test_cluster_flowers(spark, data_dir, tmp_path):
    flowers = run_reference_query(data_dir, "flowers").dropna(subset=PETAL_FEATURES)[
        ["flower_id", *PETAL_FEATURES, "species"]
    ]
    pdf = segmentation.cluster_flowers(spark, data_dir, output_dir=tmp_path).toPandas()
    assert_rows(
        pdf[flowers.columns].itertuples(index=False), flowers.itertuples(index=False)
    )
    points = to_feature_matrix(pdf, PETAL_FEATURES)
    centroids = check_labels(pdf, points, ["centroid_width", "centroid_length"])
    assert list(pdf.inertia.unique()) == pytest.approx(
        [check_clustering(points, centroids, 3)[1]]
    )
    [model] = load_steps(get_output_folder(spark, tmp_path, "flower_model"))
    assert model.centroids == centroids.tolist()


def test_species_agreement(spark, data_dir):
    counts = Counter(
        (row.species, row.cluster)
        for row in segmentation.cluster_flowers(spark, data_dir).collect()
    )
    totals = Counter(species for species, _ in counts.elements())
    expected = [
        (species, cluster, n, n / totals[species])
        for (species, cluster), n in counts.items()
    ]
    assert_rows(segmentation.species_agreement(spark, data_dir), expected)


def test_kmeans_assign_fits_on_train_split_only(spark, data_dir):
    pdf = segmentation.kmeans_assign(spark, data_dir).toPandas()
    assert len(pdf) == len(run_reference_query(data_dir, "flowers"))
    assert pdf.cluster.isna().equals(pdf[list(FLOWER_FEATURES)].isna().any(axis=1))
    pdf = pdf.dropna(subset="cluster")
    centroids = (
        pdf[pdf.split == "train"]
        .groupby("cluster")[list(FLOWER_FEATURES)]
        .mean()
        .to_numpy()
    )
    check_clustering(
        to_feature_matrix(pdf[pdf.split == "train"], FLOWER_FEATURES), centroids, 3
    )
    assert (
        np.mean(
            squared_distances(
                to_feature_matrix(pdf, FLOWER_FEATURES), centroids
            ).argmin(axis=1)
            == pdf.cluster
        )
        > 0.995
    )


def test_kmeans_centroids(spark, data_dir):
    clusters = segmentation.kmeans_centroids(spark, data_dir).toPandas()
    points = to_feature_matrix(
        run_reference_query(data_dir, "flowers"), FLOWER_FEATURES
    )
    sizes, inertia = check_clustering(
        points, clusters.filter(like="centroid_").to_numpy(), 3
    )
    assert list(clusters.n) == list(sizes)
    assert clusters.inertia.sum() == pytest.approx(inertia)


def test_cluster_overlay_projects_centroids_onto_selected_axes(spark, data_dir):
    pdf = (
        segmentation.cluster_overlay(spark, data_dir)
        .toPandas()
        .merge(run_reference_query(data_dir, "flowers"))
    )
    assert len(pdf) == len(
        to_feature_matrix(
            run_reference_query(data_dir, "flowers"), PETAL_AND_SEPAL_FEATURES
        )
    )
    assert pdf.x.equals(pdf.petal_length) and pdf.y.equals(pdf.sepal_width)
    for axis in ("x", "y"):
        means = pdf.groupby("cluster")[axis].transform("mean")
        np.testing.assert_allclose(
            pdf[f"centroid_{axis}"], means, atol=0.001 * np.ptp(pdf[axis])
        )


def test_kmeans_elbow(spark, data_dir, tmp_path):
    flowers = run_reference_query(data_dir, "flowers")
    result = segmentation.kmeans_elbow(spark, data_dir, output_dir=tmp_path).toPandas()
    k_values = {
        name: sorted(set(group.k)) for name, group in result.groupby("feature_set")
    }
    assert k_values == {"petal": list(range(2, 12)), "petal_sepal": list(range(2, 11))}
    feature_matrices = {
        "petal": to_feature_matrix(flowers, PETAL_FEATURES),
        "petal_sepal": to_feature_matrix(flowers, PETAL_AND_SEPAL_FEATURES),
    }
    check_sweep(result, "feature_set", feature_matrices)
    curve = (
        result[["feature_set", "k", "inertia"]]
        .drop_duplicates()
        .itertuples(index=False)
    )
    assert_rows(get_output_folder(spark, tmp_path, "flower_elbow_curve").read(), curve)


def test_customer_elbow(spark, data_dir):
    raw = to_feature_matrix(
        run_reference_query(data_dir, "mall_customers"), AGE_AND_INCOME_COLUMNS
    )
    result = segmentation.customer_elbow(spark, data_dir).toPandas()
    assert len(result) == 2 * sum(range(2, 11))
    check_sweep(result, "variant", {"raw": raw, "scaled": minmax_scale(raw, raw)})


def test_points_elbow(spark, data_dir):
    raw = to_feature_matrix(run_reference_query(data_dir, "xy_points"), "xy")
    result = segmentation.points_elbow(spark, data_dir).toPandas()
    assert len(result) == sum(range(2, 11))
    check_sweep(result, "variant", {"scaled": minmax_scale(raw, raw)})


def test_kmeans_scaling_comparison(spark, data_dir):
    raw = to_feature_matrix(
        run_reference_query(data_dir, "mall_customers"), AGE_AND_INCOME_COLUMNS
    )
    result = segmentation.kmeans_scaling_comparison(spark, data_dir).toPandas()
    labels = []
    for variant, points in {"raw": raw, "scaled": minmax_scale(raw, raw)}.items():
        centroids = (
            result.groupby(f"{variant}_cluster")[
                [f"{variant}_age", f"{variant}_income"]
            ]
            .first()
            .to_numpy()
        )
        check_clustering(points, centroids, 3)
        labels.append(squared_distances(points, centroids).argmin(axis=1))
    expected = [
        (a, b, int(np.sum((labels[0] == a) & (labels[1] == b))))
        for a in range(3)
        for b in range(3)
    ]
    assert_rows(
        result[["raw_cluster", "scaled_cluster", "n"]].itertuples(index=False), expected
    )


def test_kmeans_sweep(spark, data_dir):
    source_pdf = (
        run_reference_query(data_dir, "xy_points").dropna().sort_values("point_id")
    )
    raw = to_feature_matrix(source_pdf, "xy")
    result = segmentation.kmeans_sweep(spark, data_dir).toPandas()
    clusterings = result.sort_values("point_id").groupby(["variant", "k"])
    assert list(clusterings.groups) == [
        (variant, k) for variant in ("raw", "scaled") for k in (2, 3, 4)
    ]
    for (variant, k), group in clusterings:
        points = raw if variant == "raw" else minmax_scale(raw, raw)
        assert list(group.point_id) == list(source_pdf.point_id)
        np.testing.assert_allclose(to_feature_matrix(group, "xy"), points)
        check_clustering(
            points, check_labels(group, points, ["centroid_x", "centroid_y"]), k
        )


def test_kmeans_sweep_reads_csv_export(spark, tiny_dir, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_bytes(b"east,north\r\n0,0\r\n0,2\r\n10,0\r\n,5\r\n10,2.0\r\n")
    result = segmentation.kmeans_sweep(
        spark, tiny_dir, columns=["east", "north"], max_k=2, csv_path=csv_path
    )
    expected = [
        (1, 0, 0, 0, 0, 1),
        (2, 0, 2, 0, 0, 1),
        (3, 10, 0, 1, 10, 1),
        (5, 10, 2, 1, 10, 1),
    ]
    assert_rows(result.where("variant = 'raw'").drop("variant", "k"), expected)


def test_kmeans_from_centres(spark, data_dir):
    raw = to_feature_matrix(run_reference_query(data_dir, "xy_points"), "xy")
    points = minmax_scale(raw, raw)
    centroids, labels = brute_force.run_lloyd(
        points, np.array([[0.2, 0.2], [0.4, 0.4], [0.6, 0.6], [0.8, 0.8]])
    )
    expected = [
        (
            label,
            int(np.sum(labels == label)),
            *centroid,
            ((points[labels == label] - centroid) ** 2).sum(),
        )
        for label, centroid in enumerate(centroids)
    ]
    assert_rows(segmentation.kmeans_from_centres(spark, data_dir), expected)


def test_cluster_property_locations(spark, data_dir):
    properties = run_reference_query(data_dir, "roll_in_splits")
    pdf = (
        segmentation.cluster_property_locations(spark, data_dir)
        .toPandas()
        .merge(properties, validate="1:1")
    )
    assert len(pdf) == len(properties)
    has_coordinates = pdf.latitude.notna() & pdf.longitude.notna()
    assert (
        pdf[~has_coordinates][["cluster", "centroid_lat", "centroid_long"]]
        .isna()
        .all(axis=None)
    )
    pdf = pdf[has_coordinates]
    points = to_feature_matrix(pdf, ["latitude", "longitude"]) / 1e6
    check_clustering(
        points[pdf.split == "train"],
        check_labels(pdf, points, ["centroid_lat", "centroid_long"]),
        7,
    )


def test_cluster_error_profile(spark, data_dir):
    errors = (
        run_reference_query(data_dir, "sales")
        .groupby("parcelid", as_index=False)
        .logerror.mean()
    )
    parcels = (
        run_reference_query(data_dir, "roll")[["parcelid", "latitude", "longitude"]]
        .merge(errors)
        .dropna()
    )
    points = to_feature_matrix(parcels, ["latitude", "longitude"]) / 1e6
    result = (
        segmentation.cluster_error_profile(spark, data_dir)
        .toPandas()
        .sort_values("cluster")
    )
    centroids = result[["centroid_lat", "centroid_long"]].to_numpy()
    sizes, _ = check_clustering(points, centroids, 7)
    labels = pd.Series(
        squared_distances(points, centroids).argmin(axis=1), parcels.index
    )
    means = parcels.logerror.groupby(labels).mean()
    anova_result = brute_force.anova(parcels.logerror, labels)
    expected = [
        (label, int(sizes[label]), *centroids[label], means[label], *anova_result)
        for label in range(7)
    ]
    assert_rows(result.itertuples(index=False), expected)
