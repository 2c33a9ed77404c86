"""Tests for dropping, filling and imputing missing values."""

import pytest

from tablewright.operators import missing
from tests.support import NAN, assert_rows


def test_drop_missing_drops_nan_and_keeps_empty_strings(table):
    df = table(
        "x double, text string", [(1.0, ""), (NAN, "a"), (None, "b"), (2.0, None)]
    )
    assert_rows(missing.drop_missing(df), [(1.0, "")])
    assert_rows(missing.drop_missing(df, exempt=["text"]), [(1.0, ""), (2.0, None)])


def test_fill_constants_uses_per_column_values(table):
    df = table(
        "`pool.count` double, heating string", [(NAN, None), (None, ""), (1.0, "Gas")]
    )
    filled = missing.fill_constants(df, {"pool.count": 0, "heating": "Other"})
    assert_rows(filled, [(0.0, "Other"), (0.0, ""), (1.0, "Gas")])


def test_drop_sparse_drops_columns_before_rows_and_rounds_half_to_even(table):
    rows = [
        (1, 1.0, 1, 1),
        (2, 1.0, None, 1),
        (3, NAN, None, 1),
        (4, None, None, 1),
        (5, None, None, None),
    ]
    df = table("id int, `two.values` double, one_value int, four_values int", rows)
    pruned = missing.drop_sparse(df, 0.5, 0.75, keys=["id"])
    assert pruned.columns == ["id", "two.values", "four_values"]
    assert_rows(pruned, [(1, 1.0, 1), (2, 1.0, 1)])
    assert_rows(
        missing.drop_sparse(df, 1.0, 1.0, keys=["id"]), [(key,) for key in range(1, 6)]
    )


def test_prune_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="typo"):
        missing.prune_columns_and_rows(table("a int", [1]), ["typo"])


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("mean", 4.5), ("median", 3.5), ("most_frequent", 1), ("constant", 0)],
)
def test_imputer_fits_on_training_data_only(table, strategy, fill):
    imputer = missing.fit_imputer(
        table("x int", [9, 9, 1, 1, 3, 4, -1, -1, -1, None]), {"x": -1}, strategy
    )
    filled = imputer.transform(table("x double", [-1.0, 100.0, None, NAN]))
    assert_rows(filled, [(fill,), (100,), (fill,), (fill,)], ordered=True)


@pytest.mark.parametrize("strategy", ["mean", "median", "most_frequent"])
def test_imputer_returns_null_when_all_training_values_are_missing(table, strategy):
    df = table("x int", [-1, None])
    assert_rows(
        missing.fit_imputer(df, {"x": -1}, strategy).transform(df), [(None,), (None,)]
    )


def test_validity_bitmask_spans_multiple_words(table):
    columns = [f"c{index}" for index in range(130)]
    df = table(
        ", ".join(f"{name} double" for name in columns),
        [[NAN if index % 3 else 1.0 for index in range(130)]],
    )
    bitmask = missing.ValidityBitmask(columns)
    packed = bitmask.record(bitmask.record(df, columns[:100]), columns[100:]).select(
        bitmask.words
    )
    exprs = [
        bitmask.count_filled(columns),
        bitmask.all_filled(["c0", "c63", "c129"]),
        bitmask.all_filled(["c0", "c62"]),
    ]
    assert_rows(packed.selectExpr(*exprs), [(44, True, False)])
