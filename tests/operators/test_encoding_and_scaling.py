"""Tests for fitting encoders and scalers on one DataFrame and applying them to another."""

import pytest

from tablewright.operators import encoding, scaling
from tests.support import NAN, assert_rows


def test_one_hot_drops_first_category(table):
    encoder = encoding.fit_one_hot(
        table("county string", ["St. `Z`", "LA", "Orange", None, "LA"]), "county"
    )
    encoded = encoder.transform(
        table("county string", ["St. `Z`", "LA", "Orange", None, "unseen"])
    )
    assert encoded.columns == ["county", "county_Orange", "county_St. `Z`"]
    assert_rows(
        encoded.drop("county"), [(0, 1), (0, 0), (1, 0), (0, 0), (0, 0)], ordered=True
    )


def test_one_hot_sorts_categories_numerically_and_allows_empty_prefix(table):
    encoder = encoding.fit_one_hot(
        table("city bigint", [10, 9, 2**40]), "city", prefix=""
    )
    assert encoder.indicators == ["10", str(2**40)]


def test_one_hot_adds_no_indicator_for_single_category(table):
    df = table("x int", [1, 1])
    assert encoding.fit_one_hot(df, "x").transform(df).columns == ["x"]


def test_sparse_one_hot_handles_high_cardinality(spark, no_broadcasts):
    df = spark.range(-6000, 10_050).selectExpr("if(id >= 0, id * 3, NULL) AS x")
    sparse_encoder = encoding.fit_sparse_one_hot(df, "x")
    indexed = sparse_encoder.transform(df)
    assert sparse_encoder.n_indicators == 10_049
    assert_rows(
        indexed.selectExpr("count(*)", "count_if(hot_position <=> nullif(x DIV 3, 0))"),
        [(16_050, 16_050)],
    )
    assert sparse_encoder.encoder("x_").widen(indexed).columns == [
        "x",
        *(f"x_{3 * index}" for index in range(1, 10_050)),
    ]


def test_missing_value_nulls_only_dependent_polynomial_terms(table):
    expanded = encoding.polynomial_features(
        table("a int, b double", [(2, 3.0), (0, NAN)]), ["a", "b"]
    )
    assert expanded.columns == ["bias", "a", "b", "a_a", "a_b", "b_b"]
    assert_rows(expanded, [(1, 2, 3, 4, 6, 9), (1, 0, None, 0, None, None)])


@pytest.mark.parametrize(
    ("fit", "expected"),
    [
        (scaling.fit_minmax, [0, 1, 1.5]),
        (scaling.fit_standard, [-1, 1, 2]),
        (scaling.fit_robust, [-1, 1, 2]),
    ],
)
def test_linear_scalers_do_not_clip(table, fit, expected):
    schema = "x double, constant int, empty int"
    scaler = fit(
        table(schema, [(10.0, 7, None), (20.0, 7, None), (NAN, 7, None)]),
        ["x", "constant", "empty"],
    )
    scaled = scaler.transform(
        table(schema, [(10.0, 7, 1), (20.0, 7, 1), (25.0, 9, 1), (NAN, None, 1)])
    )
    assert_rows(
        scaled, zip([*expected, None], [0, 0, 2, None], [None] * 4), ordered=True
    )


def test_quantile_scaler_uses_average_rank_for_ties(table):
    scaler = scaling.fit_quantile(table("x double", [-2.0, 0.0, -0.0, 0.0, 4.0]), ["x"])
    scaled = scaler.transform(
        table("x double", [-9.0, -2.0, -1.0, 0.0, -0.0, 1.0, 4.0, 9.0, NAN, None])
    )
    assert [row.x for row in scaled.collect()] == [
        0,
        0,
        0.125,
        0.5,
        0.5,
        0.8125,
        1,
        1,
        None,
        None,
    ]


def test_quantile_scaler_handles_constant_and_all_null_columns(table):
    scaler = scaling.fit_quantile(
        table("x int, empty int", [(5, None)]), ["x", "empty"]
    )
    scaled = scaler.transform(
        table("x int, empty int", [(4, 1), (5, 1), (6, 1), (None, 1)])
    )
    assert_rows(scaled, [(0, None), (0, None), (1, None), (None, None)], ordered=True)


def test_scaling_histograms_widen_bin_range_for_constant_column(table):
    df = table("x int, empty int", [(3, None), (3, None)])
    assert list(scaling.fit_scalers(df, df.columns, ["robust"])) == ["robust"]
    histograms = scaling.compute_scaling_histograms(
        df, df.columns, scaling.fit_scalers(df, df.columns), bins=2
    )
    scaled_bins = [
        ("x", stage, 1, 0, 0.5, 2)
        for stage in ("minmax", "standard", "robust", "quantile")
    ]
    assert_rows(histograms.where("n > 0"), [("x", "raw", 1, 3, 3.5, 2), *scaled_bins])
