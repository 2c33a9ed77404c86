"""Tests for exact quantiles, checked against NumPy, including data that needs multiple refinement scans."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.operators import quantiles
from tablewright.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    compute_grouped_quantiles,
    select_order_statistics,
)
from tests.support import NAN, assert_rows

PROBABILITIES = [0, 0.001, 0.25, 1 / 3, 0.5, 0.99, 1]


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the size limits so a few thousand rows exercise the same code path as billions."""
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 20)
    monkeypatch.setattr(quantiles, "MAX_PARTS", 16)


def test_quartiles_interpolate_and_ignore_missing_values(table):
    df = table(
        "`a.b` double, empty int",
        [(value, None) for value in (4.0, NAN, 1.0, None, 3.0, 2.0)],
    )
    actual = compute_column_quantiles(df, ["a.b", "empty"], QUARTILES)
    assert (actual["a.b"].n, *map(actual["a.b"].at, QUARTILES)) == (4, 1.75, 2.5, 3.25)
    assert (actual["empty"].n, actual["empty"].at(0.5)) == (0, None)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=40))
def test_order_statistics_match_sorted_values_for_arbitrary_doubles(table, values):
    df = table("everyone int, value double", [(0, value) for value in values])
    actual = (
        select_order_statistics(df, ["everyone"], "sequence(0, n - 1)")
        .select("rank", "value")
        .collect()
    )
    assert sorted(map(tuple, actual)) == list(enumerate(sorted(values)))


def test_multi_scan_quantiles_match_numpy_on_pathological_distributions(
    table, small_cells
):
    rng = np.random.default_rng(3)
    columns = {
        "narrow": 1e9 + rng.normal(0, 1e-3, 3000),
        "hot_value": np.where(rng.random(3000) < 0.6, 5.0, rng.normal(5, 0.01, 3000)),
        "every_magnitude": rng.choice([-1, 1], 3000)
        * 10 ** rng.uniform(-300, 300, 3000),
        "few_values": rng.integers(-2, 3, 3000).astype(float),
    }
    df = table(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    for name, actual in compute_column_quantiles(
        df, list(columns), PROBABILITIES
    ).items():
        expected = np.quantile(columns[name], PROBABILITIES)
        np.testing.assert_allclose(
            [actual.at(p) for p in PROBABILITIES], expected, rtol=1e-14
        )


@pytest.mark.parametrize("n", [1, 70, 5000])
def test_quantiles_support_many_unsorted_probabilities(table, n):
    rng = np.random.default_rng(n)
    values = rng.lognormal(size=n)
    probabilities = rng.permutation(np.linspace(0, 1, 1000))
    actual = compute_column_quantiles(table("x double", values), ["x"], probabilities)[
        "x"
    ]
    np.testing.assert_allclose(
        [actual.at(p) for p in probabilities],
        np.quantile(values, probabilities),
        rtol=1e-12,
    )


def test_integers_beyond_double_precision_stay_exact(table, small_cells):
    df = table(
        "everyone int, value bigint", [(0, 2**62 + step * 3) for step in range(2000)]
    )
    assert_rows(
        select_order_statistics(df, ["everyone"], "array(777)").select("value"),
        [(2**62 + 777 * 3,)],
    )


def test_grouped_quantiles_handle_skewed_group_sizes(table, small_cells, no_broadcasts):
    rng = np.random.default_rng(4)
    groups = {
        "hot": rng.normal(100, 1, 4000),
        None: rng.normal(0, 1, 7),
        "single": np.array([2.5]),
    }
    df = table(
        "name string, value double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    actual = [
        (name, n, *quantile_values)
        for name, n, quantile_values in compute_grouped_quantiles(
            df, ["name"], PROBABILITIES
        ).collect()
    ]
    assert_rows(
        actual,
        [
            (name, len(values), *np.quantile(values, PROBABILITIES))
            for name, values in groups.items()
        ],
    )


def test_quantiles_reject_out_of_range_probability(table):
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_column_quantiles(table("x int", [1]), ["x"], [25])
