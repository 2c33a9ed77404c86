"""Tests for significance tests, error metrics and plot statistics, using small hand-checkable examples."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import (
    anova,
    correlation,
    distributions,
    histograms,
    metrics,
    selection,
)
from tests import brute_force
from tests.support import NAN, assert_rows


def test_pearson_test_and_trend_lines_handle_undefined_cases(table):
    rows = [
        (1, 1, 5, 1.0, -0.1),
        (3, 2, 5, 2.0, -0.3),
        (2, 3, 5, NAN, -0.2),
        (4, 4, 5, None, -0.4),
    ]
    df = table("y int, x int, constant int, scarce double, perfect double", rows)
    expected = [
        ("x", 4, 0.8, 0.2),
        ("constant", 4, None, None),
        ("scarce", 2, None, None),
        ("perfect", 4, -1, 0),
    ]
    assert_rows(correlation.pearson_test(df, df.columns[1:], "y"), expected)
    trend_lines = correlation.fit_trend_lines(
        df, ["x", "constant", "scarce"], "y", points=2
    )
    assert_rows(
        trend_lines.select("feature", "slope", "intercept", "x"),
        [("x", 0.8, 0.5, 1), ("x", 0.8, 0.5, 4)],
    )


def test_f_scores_rank_perfect_feature_first_and_break_ties_by_later_column(table):
    df = table("y int, x int", [(1, 1), (3, 2), (2, 3), (4, 4)])
    df = df.selectExpr("*", "5 AS flat", "x / 7 AS twin", "y / 3 AS perfect")
    scores = selection.compute_f_scores(df, ["x", "flat", "twin", "perfect"], "y")
    assert_rows(
        scores.items(),
        [("perfect", math.inf), ("twin", 32 / 9), ("x", 32 / 9), ("flat", 0)],
        ordered=True,
    )


def test_compare_levels_ignores_other_levels(table):
    df = table(
        "pool int, y double",
        [(0, 1.0), (0, 3.0), (1, 5.0), (1, 7.0), (1, NAN), (2, 99.0), (None, 99.0)],
    )
    comparison = anova.compare_levels(df, "pool", [1, 0], "y")
    assert (comparison.sizes, comparison.means, comparison.f_stat) == (
        {1: 2, 0: 2},
        {1: 6, 0: 2},
        8,
    )
    assert comparison.p_value == pytest.approx(0.105573, abs=1e-6)
    with_empty_level = anova.compare_levels(df, "pool", [1, 5], "y")
    assert with_empty_level == anova.LevelComparison(
        {1: 2, 5: 0}, {1: 6, 5: None}, None, None
    )


def test_anova_is_undefined_with_one_group_or_zero_variance(table):
    df = table(
        "one int, exact string, empty int, y double",
        [(1, "a", None, 0.1)] * 3 + [(1, "", None, 0.7)] * 3,
    )
    expected = [
        ("one", 6, 1, None, None),
        ("exact", 6, 2, None, None),
        ("empty", 0, 0, None, None),
    ]
    assert_rows(anova.anova_by_category(df, ["one", "exact", "empty"], "y"), expected)


def test_anova_from_partial_moments_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"kind": rng.integers(4, size=900), "part": rng.geometric(0.2, 900)}
    )
    pdf["y"] = 1e5 + rng.normal(size=900) + 0.1 * pdf.kind
    df = spark.createDataFrame(pdf)
    expected = [("kind", 900, 4, *brute_force.anova(pdf.y - 1e5, pdf.kind))]
    assert_rows(
        anova.anova_by_category(df, ["kind"], "y").drop("p_value"), [expected[0][:-1]]
    )
    partial_moments = anova.compute_partial_moments(df, ["kind", "part"], "y")
    assert_rows(
        anova.anova_from_moments(partial_moments, ["kind"]).drop("p_value"),
        [expected[0][:-1]],
    )


def test_r2_differs_from_explained_ratio_and_tie_does_not_beat_baseline(table):
    errors = metrics.compute_error_metrics(
        table("y int, yhat int", [(1, 2), (2, 2), (3, 4), (None, 9)]), "y", "yhat"
    )
    assert_rows(errors.select("n", "sse", "ess", "tss"), [(3, 2, 4, 6)])
    assert_rows(errors.select("r2", "explained_ratio", "beats"), [(0, 2 / 3, False)])


def test_r2_handles_constant_target_and_missing_predictions(table):
    rows = [
        ("exact", 2, 2),
        ("exact", 2, 2),
        ("off", 2, 3),
        ("unfitted", 2, 2),
        ("unfitted", 3, None),
    ]
    scores = metrics.compute_rmse_r2(
        table("kind string, y int, yhat int", rows), "y", "yhat", ["kind"]
    )
    assert_rows(
        scores, [("exact", 2, 0, 1), ("off", 1, 1, 0), ("unfitted", 2, None, None)]
    )


def test_histogram_closes_last_bin_and_widens_range_of_constant_column(table):
    df = table("x int, constant int, empty int", [(x, 7, None) for x in range(5)])
    assert_rows(
        histograms.histogram(df, ["x", "empty"], bins=2),
        [("x", 0, 2, 0, 2, 2), ("x", 1, 2, 2, 4, 3)],
    )
    assert_rows(
        histograms.histogram(df, ["constant"]), [("constant", 0, 1, 6.5, 7.5, 5)]
    )
    assert_rows(
        histograms.histogram(df, ["constant"], bins=2).select("bin", "frequency"),
        [(0, 0), (1, 5)],
    )


def test_histogram_stays_sparse_with_extreme_outlier(table):
    rows = histograms.histogram(
        table("x double", [1.0, 2.0, 3.0, 4.0, 1e12]), ["x"]
    ).collect()
    assert rows[0].n_bins > 2**32
    assert sorted(row.frequency for row in rows) == [1, 1, 3]


def test_pair_density_assigns_constant_column_to_bin_zero(table):
    df = table("a int, empty int, b int, c int", [(0, None, 5, None), (10, None, 5, 1)])
    expected = [
        ("a", "b", 0, 0, 1),
        ("a", "b", 19, 0, 1),
        ("a", "c", 19, 0, 1),
        ("b", "c", 0, 0, 1),
    ]
    assert_rows(histograms.pair_density(df, df.columns), expected)


def test_whiskers_are_observed_values(table):
    df = table("x double", [1.0, 2.0, 3.0, 4.0, 100.0, NAN])
    assert_rows(distributions.box_stats(df, "x"), [(5, 2, 3, 4, 1, 4, 1)])


def test_letter_value_depth_increases_as_row_count_doubles(spark):
    df = spark.range(63).selectExpr("id < 31 AS small", "id AS x")
    depths = distributions.letter_values(df, "x", ["small"]).select(
        "small", "depth", "lower_value"
    )
    assert_rows(depths, [(True, 1, 7.5), (False, 1, 38.75), (False, 2, 34.875)])


def test_density_curves_match_exact_kde_including_tails(table):
    values = np.append(np.random.default_rng(6).normal(size=3000), 40.0)
    rows = (
        [("varied", value) for value in values]
        + [("constant", 1.0)] * 3
        + [("single", 1.0)]
    )
    curves = distributions.density_curves(
        table("kind string, v double", rows), "v", ["kind"]
    )
    curve = curves.toPandas().sort_values("point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
    z = (grid[:, None] - values) / bandwidth
    exact = np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert set(curve.kind) == {"varied"}
    np.testing.assert_allclose(curve.x, grid, rtol=1e-11)
    np.testing.assert_allclose(
        curve.density, np.where(exact < 1e-12 * exact.max(), 0, exact), rtol=1e-11
    )
