"""Tests for regression on collinear, constant, empty and heavily partitioned input."""

import numpy as np
import pytest

from tablewright.errors import NotConvergedError
from tablewright.operators import blocks, least_squares, tweedie
from tablewright.operators.metrics import Score
from tablewright.operators.regression import RegressionStudy, fit_line
from tablewright.operators.selection import rank_features_by_rfe
from tests import brute_force
from tests.support import NAN, assert_rows

SCHEMA = "split string, a double, b double, y double"


def coefficients(model) -> list[float]:
    return [value for _, value in model.coefficients()]


def test_collinear_features_share_weight_and_constant_features_get_zero(table):
    df = table(
        "a double, twin double, flat double, y double",
        [(a, 3.0 * a + 1, 0.1, 10.0 + 2 * a) for a in range(5)],
    )
    study = RegressionStudy(df, ["a", "twin", "flat"], "y")
    assert coefficients(study.ols()) == pytest.approx([10, 4, 4, 0])
    assert rank_features_by_rfe(study) == ["twin", "a", "flat"]


def test_fit_ignores_held_out_and_incomplete_rows(table):
    train_rows = [
        ("train", 0.0, 1.0, 1.0),
        ("train", 1.0, 0.0, 3.0),
        ("train", 2.0, 4.0, 4.0),
        ("train", 3.0, 1.0, 9.0),
    ]
    excluded_rows = [
        ("validate", 1e6, -1e6, 5.0),
        ("test", -7.0, 2.0, 1e9),
        ("train", NAN, 99.0, 1.0),
        (None, 5.0, 5.0, 5.0),
    ]
    train_study, full_study = (
        RegressionStudy(table(SCHEMA, rows), ["a", "b"], "y", 2)
        for rows in (train_rows, train_rows + excluded_rows)
    )
    assert train_study.scaler == full_study.scaler
    assert coefficients(full_study.polynomial(2)) == pytest.approx(
        coefficients(train_study.polynomial(2))
    )


def test_constant_target_is_predicted_exactly(table):
    rows = [("train", float(a), 1.0, 0.1) for a in range(30)] + [
        ("validate", 1.0, 1.0, 0.1),
        ("test", 1.0, 1.0, 2.1),
    ]
    study = RegressionStudy(table(SCHEMA, rows), ["a", "b"], "y", 2)
    for scores in study.score(study.candidates(power=2)).values():
        assert scores == {
            "train": Score(30, 0, 1),
            "validate": Score(1, 0, 1),
            "test": Score(1, 2, 0),
        }


@pytest.mark.parametrize("degree", [1, 2])
def test_empty_training_set_yields_null_metrics_and_predictions(table, degree):
    df = table(SCHEMA, [("test", 1.0, 2.0, 3.0)])
    study = RegressionStudy(df, ["a", "b"], "y", degree)
    for scores in study.score(study.candidates(power=2)).values():
        assert scores == {"train": Score(), "validate": Score(), "test": Score(1)}
    assert_rows(study.predict(df, study.ols()).select("prediction"), [(None,)])


def test_ols_with_tree_aggregation_matches_reference(spark):
    ids = spark.range(0, 5000, 1, blocks.MAX_COLLECTED_SUMMARIES + 6)
    df = ids.selectExpr(
        "1e9 + id AS a", "sin(id) AS b", "id / 100 + 5 * sin(id) + cos(id * id) AS y"
    )
    data = df.toPandas().to_numpy()
    expected = brute_force.least_squares(
        brute_force.minmax_scale(data[:, :2], data[:, :2]), data[:, 2]
    )
    assert coefficients(RegressionStudy(df, ["a", "b"], "y").ols()) == pytest.approx(
        expected, rel=1e-9
    )


def test_log_link_models_reach_zero_gradient_on_steep_collinear_data(table):
    rng = np.random.default_rng(8)
    a = np.linspace(0, 1, 400)
    y = np.exp(8 * a) * rng.gamma(5, 0.2, 400)
    hyperparams = [(1, 0), (1.5, 0.5), (2, 0), (3, 0.001)]
    models = RegressionStudy(
        table("a double, b double, y double", zip(a, a, y)), ["a", "b"], "y"
    ).tweedie(hyperparams)
    for (power, alpha), model in zip(hyperparams, models):
        mean = np.exp(model.intercept + sum(model.weights) * a)
        row_gradients = (mean - y) * mean ** (1 - power)
        assert model.weights[0] == pytest.approx(model.weights[1])
        gradient = [
            row_gradients.mean(),
            (row_gradients * a).mean() + alpha * model.weights[0],
        ]
        assert gradient == pytest.approx(
            [0, 0], abs=1e-5 * np.abs(row_gradients).mean()
        )


@pytest.mark.parametrize(("power", "y"), [(1, -1.0), (2, 0.0), (0.5, 1.0)])
def test_tweedie_rejects_invalid_power_or_target(table, power, y):
    with pytest.raises(ValueError, match="power"):
        RegressionStudy(
            table("a int, y double", [(1, y), (2, 5.0)]), ["a"], "y"
        ).tweedie([(power, 0)])


def test_fit_line_predicts_target_mean_for_constant_feature(table):
    assert coefficients(
        fit_line(table("x double, y int", [(0.1, 1), (0.1, 2), (0.1, 6)]), "x", "y")
    ) == [3, 0]


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "LASSO_MAX_SWEEPS", 1)
    monkeypatch.setattr(tweedie, "MAX_SCANS", 1)
    study = RegressionStudy(
        spark.range(50).selectExpr("id AS a", "id * id AS b", "exp(id / 10) AS y"),
        ["a", "b"],
        "y",
    )
    with pytest.raises(NotConvergedError):
        study.lasso(1.0)
    with pytest.raises(NotConvergedError):
        study.tweedie([(1.0, 0.0)])
