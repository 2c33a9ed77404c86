"""Compare feature selection, backtesting and per-city models with reference fits on the same data."""

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import studies
from tablewright.plans.vocabulary import (
    HOME_FEATURES,
    HOME_TARGET,
    ROLL_FEATURES,
    ROLL_TARGET,
)
from tablewright.sources.versions import get_output_folder
from tests import brute_force
from tests.jobs.test_valuation import Problem
from tests.support import assert_rows, run_reference_query


@pytest.fixture
def homes(rough_dir) -> pd.DataFrame:
    pdf = run_reference_query(rough_dir, "clean_properties")
    return pdf.assign(
        split=(pdf.parcelid % 5).map(
            {0: "train", 1: "train", 2: "train", 3: "validate", 4: "test"}
        )
    )


def test_models_on_selected_features(spark, rough_dir, homes, tmp_path):
    quality = homes.bldg_quality_score.replace(-1, np.nan)
    homes["bldg_quality_score"] = quality.fillna(quality[homes.split == "train"].mean())
    full_problem = Problem.of(homes, studies.CANDIDATE_FEATURES, HOME_TARGET)
    x = full_problem.x[full_problem.train]
    y = full_problem.y[full_problem.train]
    abs_correlations = [
        abs(np.corrcoef(values, y)[0, 1]) if values.std() else 0 for values in x.T
    ]
    expected = []
    for method, ranking in [
        ("k_best", np.argsort(abs_correlations)[::-1]),
        ("rfe", brute_force.elimination_order(x, y)),
    ]:
        feature_names = [
            studies.CANDIDATE_FEATURES[index] for index in sorted(ranking[:8])
        ]
        problem = Problem.of(homes, feature_names, HOME_TARGET)
        predictions = problem.candidates().items()
        expected += [
            (method, model, ",".join(feature_names), *problem.errors(yhat))
            for model, yhat in predictions
        ]
    assert_rows(
        studies.select_and_compare_models(spark, rough_dir, output_dir=tmp_path),
        expected,
    )
    histograms = get_output_folder(spark, tmp_path, "scaling_histograms").read()
    assert_rows(
        histograms.groupBy("stage").sum("n"),
        [("raw", 16 * len(y)), ("minmax", 16 * len(y))],
    )


def test_target_and_scaler_are_configurable(spark, tiny_dir):
    options = {
        "target": "logerror",
        "candidates": ["square_feet", "lat", "rooms"],
        "k": 2,
        "scaler": "quantile",
    }
    assert (
        studies.select_and_compare_models(spark, tiny_dir, **options)
        .where("rmse_train < 1")
        .count()
        == 10
    )


def test_backtest_evaluates_any_period_with_saved_pipeline(
    spark, rough_dir, homes, tmp_path
):
    default_result = studies.backtest_later_sales(
        spark, rough_dir, output_dir=tmp_path
    ).toPandas()
    sales = run_reference_query(rough_dir, "sales")
    assert (
        0
        < len(default_result)
        == len(
            default_result.merge(
                sales[sales.transactiondate >= "2018"].drop_duplicates()
            )
        )
    )

    period = {"start": "2017-09-01", "end": "2018-01-01"}
    period_result = studies.backtest_later_sales(
        spark, rough_dir, output_dir=tmp_path, retrain=False, **period
    )
    sold = set(
        sales.parcelid[
            sales.transactiondate.between(*period.values(), inclusive="left")
        ].dropna()
    )
    problem = Problem.of(homes, HOME_FEATURES, HOME_TARGET)
    in_period = homes.parcelid.isin(sold).to_numpy()
    expected = homes.assign(prediction=problem.candidates()["Polynomial Regression"])[
        in_period
    ]
    columns = ["parcelid", "logerror", HOME_TARGET, "prediction"]
    assert_rows(
        period_result.where("NOT is_outlier").select(columns),
        expected[columns].itertuples(index=False),
    )
    metrics = brute_force.rmse_r2(problem.y[in_period], expected.prediction.to_numpy())
    assert_rows(
        get_output_folder(spark, tmp_path, "backtest_errors").read(),
        [(len(expected), *metrics)],
    )
    stages = (
        run_reference_query(rough_dir, "cleaning_stages")
        .query("parcelid in @sold")
        .last_stage
    )
    assert period_result.where("is_outlier").count() == sum(stages == 8)
    assert get_output_folder(
        spark, tmp_path, "backtest_quarantine"
    ).read().count() == sum(stages < 8)


def test_city_value_models_fits_one_model_per_city(spark, data_dir):
    parcels = run_reference_query(data_dir, "features_and_target").merge(
        run_reference_query(data_dir, "roll")[["parcelid", "regionidcity"]]
    )
    global_problem = Problem.of(parcels, ROLL_FEATURES, ROLL_TARGET)
    parcels["overall"] = global_problem.fitted(global_problem.x)
    result = (
        studies.city_value_models(spark, data_dir).toPandas().set_index("regionidcity")
    )
    assert set(result.index) == set(parcels.regionidcity[global_problem.train].dropna())
    for city, actual in result.iterrows():
        city_problem = Problem.of(
            parcels[parcels.regionidcity == city], ROLL_FEATURES, ROLL_TARGET
        )
        val_mask = (city_problem.rows.split == "validate").to_numpy()
        sq_errors = (
            pd.Series((city_problem.fitted(city_problem.x) - city_problem.y) ** 2),
            (city_problem.rows.overall - city_problem.y) ** 2,
        )
        rmse = np.sqrt(
            [
                sq_errors[0][city_problem.train].mean(),
                sq_errors[0][val_mask].mean(),
                sq_errors[1][val_mask].mean(),
            ]
        )
        np.testing.assert_allclose(
            actual,
            [city_problem.train.sum(), val_mask.sum(), *rmse],
            rtol=1e-7,
            atol=0.01,
        )
