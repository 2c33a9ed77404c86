"""Evaluation metrics for a least-squares linear regression of property value on living area."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import metrics
from tablewright.operators.missing import drop_missing
from tablewright.operators.regression import fit_line
from tablewright.operators.sampling import (
    SPLIT_COLUMN,
    TRAIN,
    filter_split,
    split_by_key,
)
from tablewright.plans.vocabulary import CITY_ID, PARCEL_ID
from tablewright.sources.catalog import PROPERTIES, read_table


def rmse_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 per split for the model fitted on the training split."""
    return metrics.compute_rmse_r2(
        _predict_with_train_fit(spark, data_dir), "y", "yhat", [SPLIT_COLUMN]
    )


def error_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error, explained and total sums of squares per split for the model fitted on the training split."""
    return metrics.compute_sums_of_squares(
        _predict_with_train_fit(spark, data_dir), "y", "yhat", [SPLIT_COLUMN]
    )


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all error metrics per split for the model fitted on the training split and for the mean baseline."""
    return metrics.build_error_report(
        _predict_with_train_fit(spark, data_dir), "y", "yhat", [SPLIT_COLUMN]
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a baseline that predicts each split's own mean value."""
    return metrics.compute_baseline_errors(
        split_by_key(_pairs(spark, data_dir), PARCEL_ID), "y", [SPLIT_COLUMN]
    )


def beats_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each city, whether the global model outperforms that city's mean baseline."""
    return metrics.beats_baseline(
        drop_missing(_predict_with_full_fit(spark, data_dir), [CITY_ID]),
        "y",
        "yhat",
        [CITY_ID],
    )


def fit_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's area and value with the predictions of the global model and the mean baseline."""
    return metrics.add_baseline(
        _predict_with_full_fit(spark, data_dir).drop(CITY_ID), "y"
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's residuals for the global model and the mean baseline."""
    return metrics.add_residuals(
        _predict_with_full_fit(spark, data_dir).drop(CITY_ID), "y", "yhat"
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    properties = read_table(spark, data_dir, PROPERTIES)
    return drop_missing(
        properties.selectExpr(
            PARCEL_ID, CITY_ID, "finished_area AS x", "assessed_value AS y"
        ),
        ["x", "y"],
    )


def _predict_with_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = split_by_key(_pairs(spark, data_dir), PARCEL_ID)
    return fit_line(filter_split(observations, TRAIN), "x", "y").transform(
        observations, "yhat"
    )


def _predict_with_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = _pairs(spark, data_dir)
    return fit_line(observations, "x", "y").transform(observations, "yhat")


JOBS = [
    rmse_r2,
    error_sums,
    error_report,
    baseline_errors,
    beats_baseline,
    fit_overlay,
    residuals,
]
