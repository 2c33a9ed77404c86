"""Compare the regression jobs with reference fits on the same data."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.kmeans import fit_kmeans
from tablewright.plans import significance, valuation
from tablewright.plans.vocabulary import (
    HOME_FEATURES,
    HOME_TARGET,
    ROLL_FEATURES,
    ROLL_TARGET,
)
from tablewright.sources.versions import get_output_folder
from tests import brute_force
from tests.brute_force import expand_polynomial, least_squares, predict
from tests.support import assert_rows, run_reference_query


@dataclass
class Problem:
    rows: pd.DataFrame
    x: np.ndarray
    y: np.ndarray
    train: np.ndarray

    @classmethod
    def of(cls, pdf: pd.DataFrame, features, target) -> "Problem":
        x = pdf[list(features)].to_numpy(float)
        train_mask = (pdf.split == "train").to_numpy()
        return cls(
            pdf,
            brute_force.minmax_scale(x, x[train_mask]),
            pdf[target].to_numpy(float),
            train_mask,
        )

    def fit(self, solver, *hyperparams) -> np.ndarray:
        return solver(self.x[self.train], self.y[self.train], *hyperparams)

    def fitted(self, design_matrix: np.ndarray) -> np.ndarray:
        return predict(
            least_squares(design_matrix[self.train], self.y[self.train]), design_matrix
        )

    def errors(self, yhat: np.ndarray, splits=("train", "validate")) -> list[float]:
        masks = [(self.rows.split == split).to_numpy() for split in splits]
        return [
            value
            for mask in masks
            for value in brute_force.rmse_r2(self.y[mask], yhat[mask])
        ]

    def candidates(self) -> dict[str, np.ndarray]:
        return {
            "baseline": np.full(len(self.y), self.y[self.train].mean()),
            "ols": self.fitted(self.x),
            "LassoLars": predict(self.fit(brute_force.lasso, 1), self.x),
            "Polynomial Regression": self.fitted(expand_polynomial(self.x, 2)),
            "GLM": self.fitted(self.x),
        }


@pytest.fixture(scope="module")
def roll(data_dir) -> Problem:
    return Problem.of(
        run_reference_query(data_dir, "features_and_target"), ROLL_FEATURES, ROLL_TARGET
    )


@pytest.fixture(scope="module")
def homes(data_dir) -> Problem:
    pdf = run_reference_query(data_dir, "clean_properties")
    pdf["split"] = (pdf.parcelid % 5).map(
        {0: "train", 1: "train", 2: "train", 3: "validate", 4: "test"}
    )
    return Problem.of(pdf, HOME_FEATURES, HOME_TARGET)


def test_fit_ols(spark, data_dir, roll):
    coefficients = roll.fit(least_squares)
    metrics = roll.errors(predict(coefficients, roll.x))
    expected = [
        (*term, *metrics) for term in zip(["intercept", *ROLL_FEATURES], coefficients)
    ]
    assert_rows(valuation.fit_ols(spark, data_dir), expected)


def test_fit_lasso(spark, data_dir, roll):
    expected = []
    for alpha in (1, 100, 1000, 10000):
        coefficients = roll.fit(brute_force.lasso, alpha)
        rmse = roll.errors(predict(coefficients, roll.x))[::2]
        expected += [
            (alpha, *term, *rmse)
            for term in zip(["intercept", *ROLL_FEATURES], coefficients)
        ]
    assert_rows(valuation.fit_lasso(spark, data_dir), expected)


def test_fit_polynomial(spark, data_dir, homes):
    expected = [
        (degree, *homes.errors(homes.fitted(expand_polynomial(homes.x, degree))))
        for degree in (1, 2, 3)
    ]
    assert_rows(valuation.fit_polynomial(spark, data_dir), expected)


def test_fit_tweedie(spark, data_dir, homes):
    expected = []
    for power in (0.0, 1.0, 1.5, 2.0):
        for alpha in (0.0, 1.0):
            linear_predictor = predict(
                homes.fit(brute_force.tweedie, power, alpha), homes.x
            )
            expected.append(
                (
                    power,
                    alpha,
                    *homes.errors(
                        np.exp(linear_predictor) if power else linear_predictor
                    ),
                )
            )
    assert_rows(valuation.fit_tweedie(spark, data_dir), expected)


def test_compare_models(spark, data_dir, homes):
    expected = [
        (name, *homes.errors(yhat)) for name, yhat in homes.candidates().items()
    ]
    assert_rows(valuation.compare_models(spark, data_dir), expected, ordered=True)


def test_compare_models_forwards_hyperparameters(spark, data_dir, homes):
    candidates = homes.candidates() | {
        "LassoLars": predict(homes.fit(brute_force.lasso, 500), homes.x),
        "Polynomial Regression": homes.fitted(expand_polynomial(homes.x, 3)),
        "GLM": np.exp(predict(homes.fit(brute_force.tweedie, 2, 0), homes.x)),
    }
    expected = [(name, *homes.errors(yhat)) for name, yhat in candidates.items()]
    assert_rows(
        valuation.compare_models(spark, data_dir, alpha=500, degree=3, power=2),
        expected,
    )


def test_holdout_report(spark, data_dir, homes):
    yhat = homes.fitted(expand_polynomial(homes.x, 2))
    expected = [
        (split, sum(homes.rows.split == split), *homes.errors(yhat, [split]))
        for split in ("train", "test")
    ]
    assert_rows(valuation.holdout_report(spark, data_dir), expected)


def test_polynomial_residuals(spark, data_dir, homes):
    test = homes.rows.assign(
        y=homes.y, yhat=homes.fitted(expand_polynomial(homes.x, 2))
    ).query("split == 'test'")
    expected = zip(
        test.parcelid,
        test.logerror,
        test.y,
        test.yhat,
        test.yhat - test.y,
        test.y.mean() - test.y,
    )
    assert_rows(valuation.polynomial_residuals(spark, data_dir), expected)


def test_cluster_regression(spark, data_dir, homes):
    locations = homes.rows[["lat", "long"]]
    centroids = fit_kmeans(
        spark.createDataFrame(locations[homes.train]), ["lat", "long"], 7
    ).centroids
    labels = brute_force.squared_distances(
        locations.to_numpy(), np.array(centroids)
    ).argmin(axis=1)
    design_matrices = {
        "without_clusters": homes.x,
        "with_clusters": np.hstack([homes.x, np.eye(7)[labels, 1:]]),
    }
    expected = [
        (name, *homes.errors(homes.fitted(matrix)))
        for name, matrix in design_matrices.items()
    ]
    assert_rows(valuation.cluster_regression(spark, data_dir), expected)


def test_predict_property_values_uses_model_with_lowest_validation_rmse(
    spark, data_dir, tmp_path
):
    result = valuation.predict_property_values(
        spark, data_dir, output_dir=tmp_path
    ).toPandas()
    cleaned = run_reference_query(data_dir, "clean_properties")
    pdf = result.merge(
        cleaned, on=["parcelid", "logerror", "property_value"], validate="1:1"
    )
    assert len(pdf) == len(result) == len(cleaned)
    assert pdf.split.value_counts().to_dict() == brute_force.expected_split_sizes(
        len(pdf)
    )

    problem = Problem.of(pdf, HOME_FEATURES, HOME_TARGET)
    candidates = problem.candidates()
    best_model = min(candidates, key=lambda name: problem.errors(candidates[name])[2])
    assert set(pdf.model) == {best_model}
    np.testing.assert_allclose(pdf.prediction, candidates[best_model], rtol=1e-9)
    comparison = [(name, *problem.errors(yhat)) for name, yhat in candidates.items()]
    assert_rows(
        get_output_folder(spark, tmp_path, "model_comparison").read(), comparison
    )
    test_metrics = (
        best_model,
        "test",
        sum(pdf.split == "test"),
        *problem.errors(candidates[best_model], ["test"]),
    )
    assert_rows(
        get_output_folder(spark, tmp_path, "test_errors").read(), [test_metrics]
    )


def test_saved_model_scores_every_unsold_parcel(spark, data_dir, tmp_path):
    sold_ids = set(run_reference_query(data_dir, "sales").parcelid.dropna())
    pdf = run_reference_query(data_dir, "roll")
    pdf["has_pool"] = pdf.poolcnt.fillna(0)
    pdf = pdf.assign(county_orange=pdf.fips == 6059, county_ventura=pdf.fips == 6111)
    train_mask = pdf.parcelid.isin(sold_ids) & pdf[
        [*ROLL_FEATURES, ROLL_TARGET]
    ].notna().all(axis=1)
    problem = Problem.of(
        pdf.assign(split=np.where(train_mask, "train", "")), ROLL_FEATURES, ROLL_TARGET
    )
    predictions = zip(pdf.parcelid, problem.fitted(problem.x))
    expected = [
        (parcel_id, None if np.isnan(yhat) else yhat)
        for parcel_id, yhat in predictions
        if parcel_id not in sold_ids
    ]

    assert_rows(
        valuation.score_saved_model(spark, data_dir, output_dir=tmp_path), expected
    )
    assert_rows(
        valuation.score_saved_model(
            spark, data_dir, output_dir=tmp_path, retrain=False
        ),
        expected,
    )
    assert get_output_folder(spark, tmp_path, "value_model").latest().number == 1


def test_recursive_feature_elimination(spark, data_dir, roll):
    raw = roll.rows[list(ROLL_FEATURES)].to_numpy(float)
    ranking = brute_force.elimination_order(brute_force.minmax_scale(raw, raw), roll.y)
    ranks = [
        (ROLL_FEATURES[index], rank) for rank, index in enumerate(ranking, start=1)
    ]
    assert_rows(significance.rfe_ranking(spark, data_dir), ranks)
    selected_features = [
        (ROLL_FEATURES[index], index + 1) for index in sorted(ranking[:3])
    ]
    assert_rows(
        significance.select_by_rfe(spark, data_dir), selected_features, ordered=True
    )


def test_feature_selection_curve(spark, data_dir, roll):
    abs_correlations = np.abs(
        np.corrcoef(roll.x[roll.train].T, roll.y[roll.train])[-1, :-1]
    )
    rankings = {
        "k_best": np.argsort(-abs_correlations),
        "rfe": roll.fit(brute_force.elimination_order),
    }
    expected = []
    for method, ranking in rankings.items():
        for k in range(1, 9):
            selected_indices = sorted(ranking[:k])
            feature_names = ",".join(ROLL_FEATURES[index] for index in selected_indices)
            expected.append(
                (
                    method,
                    k,
                    feature_names,
                    *roll.errors(roll.fitted(roll.x[:, selected_indices]))[::2],
                )
            )
    assert_rows(significance.feature_selection_curve(spark, data_dir), expected)
