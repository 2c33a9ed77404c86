"""Tests for IQR outlier handling with boundary, out-of-bounds and missing values."""

from tablewright.operators.outliers import describe_upper_excess, fit_iqr_bounds
from tests.support import NAN, assert_rows


def test_only_strict_filter_drops_boundary_and_missing_values(table):
    df = table("id int, x double", enumerate([1.0, 2.0, 3.0, 4.0, 7.0, None, NAN]))
    bounds = fit_iqr_bounds(df, ["x"])
    assert (bounds.by_column["x"].lower, bounds.by_column["x"].upper) == (-1, 7)
    assert bounds.drop_outliers(df).columns == ["x", "id"]
    assert bounds.drop_outliers(df).count() == 7
    assert bounds.keep_strictly_inside(df).count() == 4


def test_upper_excess_and_capping_preserve_nulls(table):
    df = table("x int", [1, 2, 3, 4, 100, None])
    bounds = fit_iqr_bounds(df, ["x"])
    scored = bounds.add_capped(bounds.add_upper_excess(df))
    assert_rows(
        scored,
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (100, 93, 7), (None, None, None)],
    )
    assert_rows(
        describe_upper_excess(scored),
        [("x_outliers_upper", 1, 93, None, 93, 93, 93, 93, 93)],
    )


def test_all_bounds_are_computed_from_unfiltered_rows(table):
    rows = [(1, -90, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4), (5, 5, 100), (6, None, None)]
    df = table("id int, a int, b int", rows)
    bounds = fit_iqr_bounds(df, ["a", "b"])
    assert sorted(row.id for row in bounds.drop_outliers(df).collect()) == [2, 3, 4, 6]
    assert_rows(
        bounds.list_outliers(df, ["id"]),
        [(1, "a", -90, "lower", -1, 1), (5, "b", 100, "upper", 7, 1)],
    )


def test_drop_outliers_keeps_rows_when_all_values_are_missing(table):
    df = table("x double", [None, NAN])
    for rank_error in (0, 0.01):
        assert (
            fit_iqr_bounds(df, ["x"], rank_error=rank_error).drop_outliers(df).count()
            == 2
        )
