"""Test random sampling, splitting, encoding and scaling on the source tables."""

import numpy as np
import pandas as pd

from tablewright.plans import cleaning, features
from tablewright.sources.versions import get_output_folder
from tests import brute_force
from tests.support import assert_rows, run_reference_query


def test_sample_rows_is_uniform_and_preserves_values(spark, sample_dir):
    properties = run_reference_query(sample_dir, "roll").assign(
        tenth=lambda pdf: pd.qcut(pdf.parcelid, 10)
    )
    sample = features.sample_rows(spark, sample_dir).toPandas()
    matched = sample.merge(properties, on=list(sample.columns), validate="1:1")
    assert len(matched) == len(sample) == 10_000
    assert matched.tenth.value_counts().between(850, 1150).all()


def test_split_rows_has_exact_sizes_and_ignores_key_order(spark, data_dir):
    pdf = features.split_rows(spark, data_dir).toPandas()
    assert sorted(pdf.parcelid) == sorted(
        run_reference_query(data_dir, "roll").parcelid
    )
    assert pdf.split.value_counts().to_dict() == brute_force.expected_split_sizes(
        len(pdf)
    )
    overall = pdf.split.value_counts(normalize=True)
    by_decile = pd.crosstab(pd.qcut(pdf.parcelid, 10), pdf.split, normalize="index")
    assert (
        (by_decile - overall).abs() / np.sqrt(overall * (1 - overall) / (len(pdf) / 10))
        < 5
    ).all(axis=None)


def test_split_stratified_splits_each_city_proportionally(spark, data_dir):
    pdf = features.split_stratified(spark, data_dir).toPandas()
    assert sorted(pdf.parcelid) == sorted(
        run_reference_query(data_dir, "roll").parcelid
    )
    assert pdf.split.value_counts().to_dict() == brute_force.expected_split_sizes(
        len(pdf)
    )
    counts = pd.crosstab(pdf.regionidcity.fillna(-1), pdf.split)
    brute_force.check_largest_remainder(counts.sum(axis=1), counts.test)
    brute_force.check_largest_remainder(
        counts.train + counts["validate"], counts["validate"]
    )


def test_prepare_for_modeling_imputes_from_train_and_partitions_by_split(
    spark, data_dir, tmp_path
):
    pdf = cleaning.prepare_for_modeling(spark, data_dir, output_dir=tmp_path).toPandas()
    sizes = brute_force.expected_split_sizes(len(pdf))
    assert pdf.split.value_counts().to_dict() == sizes
    expected = run_reference_query(data_dir, "clean_properties").merge(
        pdf[["parcelid", "logerror", "split"]], how="left"
    )
    train_mean = expected.query(
        "split == 'train' and bldg_quality_score != -1"
    ).bldg_quality_score.mean()
    expected = expected.replace({"bldg_quality_score": {-1: train_mean}})
    assert_rows(pdf.itertuples(index=False), expected.itertuples(index=False))
    output_path = get_output_folder(spark, tmp_path, "prepared_homes").latest().path
    assert {
        split: spark.read.parquet(f"{output_path}/split={split}").count()
        for split in sizes
    } == sizes


def test_one_hot_writes_indicator_columns(spark, rough_dir, tmp_path):
    result = (
        features.one_hot(spark, rough_dir, output_dir=tmp_path)
        .toPandas()
        .set_index("parcelid")
    )
    stored = (
        get_output_folder(spark, tmp_path, "encoded_properties")
        .read()
        .toPandas()
        .set_index("parcelid")
    )
    expected = pd.get_dummies(
        result.city_id.astype("Int64"), prefix="city_id", drop_first=True, dtype="int32"
    )
    pd.testing.assert_frame_equal(
        stored.filter(like="city_id_").sort_index(), expected.sort_index()
    )


def test_scale_quantile(spark, data_dir):
    properties = run_reference_query(data_dir, "roll_in_splits").set_index("parcelid")
    scaled = (
        features.scale_quantile(spark, data_dir)
        .toPandas()
        .set_index("parcelid")
        .loc[properties.index]
    )
    assert scaled.split.equals(properties.split)
    for name in features.SKEWED_COLUMNS:
        train = properties[name][properties.split == "train"].dropna().to_numpy()
        expected = brute_force.quantile_levels(properties[name].to_numpy(), train)
        np.testing.assert_allclose(
            scaled[name], expected, atol=1.001 / (min(1000, len(train)) - 1)
        )
        assert np.nanmedian(np.abs(scaled[name] - expected)) < 1e-12
        assert scaled[name][
            properties[name].dropna().sort_values().index
        ].is_monotonic_increasing


def test_scaling_effect(spark, data_dir):
    properties = run_reference_query(data_dir, "roll")
    result = (
        features.scaling_effect(spark, data_dir)
        .toPandas()
        .sort_values("bin")
        .groupby(["column_name", "stage"])
    )
    assert len(result) == 10
    for name in ("finished_area", "lot_area"):
        x = properties[name].dropna().to_numpy()
        stages = {
            "raw": x,
            "minmax": brute_force.minmax_scale(x, x),
            "standard": (x - x.mean()) / x.std(),
            "robust": (x - np.median(x)) / np.ptp(np.quantile(x, [0.25, 0.75])),
            "quantile": brute_force.quantile_levels(x, x),
        }
        for stage, values in stages.items():
            bins, (counts, edges) = result.get_group((name, stage)), np.histogram(
                values, 10
            )
            np.testing.assert_allclose(
                [bins.lo, bins.hi], [edges[:-1], edges[1:]], atol=1e-9
            )
            assert bins.n.sum() == len(x)
            if stage == "quantile":
                np.testing.assert_allclose(
                    bins.n, counts, atol=np.sum(np.abs(values[:, None] - edges) < 1e-3)
                )
            else:
                assert list(bins.n) == list(np.histogram(x, 10)[0])
