"""Regression error metrics, and comparisons against a baseline that predicts the mean."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import aggregates
from tablewright.functions.scalars import number
from tablewright.functions.sql_text import quote_identifiers
from tablewright.operators.missing import drop_missing
from tablewright.operators.tables import select_columns

MODEL_ERROR_COLUMNS = ["sse", "mse", "rmse"]
BASELINE_ERROR_COLUMNS = ["baseline_sse", "baseline_mse", "baseline_rmse"]
# Treat sums of squares within this ratio as tied, since floating-point summation order can explain the difference.
TIE_RATIO = 1 - 1e-12


@dataclass(frozen=True)
class Score:
    """A model's metrics on one dataset. Metrics are None if there are no rows or no fitted model."""

    n: int = 0
    rmse: float | None = None
    r2: float | None = None

    @classmethod
    def of(cls, n: int, sse: float | None, tss: float) -> "Score":
        """Build a score from the sum of squared errors and the target's total sum of squares."""
        if sse is None:
            return cls(n)
        return cls(n, math.sqrt(sse / n), 1 - sse / tss if tss else float(sse == 0))


def compute_error_metrics(
    df: DataFrame, target: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute all error metrics per group in one aggregation, using the group's mean target as the baseline.

    Rows with a missing target are skipped. Model metrics are null for a group with any missing prediction.
    ``r2`` is 1 - sse / baseline_sse and ``explained_ratio`` is ess / (ess + sse); the two agree
    only for a least-squares model evaluated on its training data.
    """
    y, yhat = number(target), number(prediction)
    n = F.count("*")
    ess = (
        aggregates.sum_of_squares(yhat)
        + n * (aggregates.mean(yhat) - aggregates.mean(y)) ** 2
    )
    has_all_predictions = F.count(yhat) == n
    return (
        drop_missing(df, [target])
        .groupBy(*quote_identifiers(group_cols))
        .agg(
            n.alias("n"),
            F.when(has_all_predictions, F.sum((yhat - y) * (yhat - y))).alias("sse"),
            F.when(has_all_predictions, ess).alias("ess"),
            aggregates.sum_of_squares(y).alias("baseline_sse"),
        )
        .selectExpr(
            "*",
            "sse / n AS mse",
            "sqrt(sse / n) AS rmse",
            "baseline_sse / n AS baseline_mse",
            "sqrt(baseline_sse / n) AS baseline_rmse",
            "ess + sse AS tss",
            "try_divide(ess, ess + sse) AS explained_ratio",
            "if(baseline_sse > 0, 1 - sse / baseline_sse, double(sse = 0)) AS r2",
            f"sse < baseline_sse * {TIE_RATIO}D AS beats",
        )
    )


def compute_rmse_r2(
    df: DataFrame, target: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE and R2. For a constant target, R2 is 1 if the predictions are exact and 0 otherwise."""
    return select_columns(
        compute_error_metrics(df, target, prediction, group_cols),
        [*group_cols, "n", "rmse", "r2"],
    )


def compute_sums_of_squares(
    df: DataFrame, target: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the error, explained and total sums of squares, along with MSE and RMSE."""
    return select_columns(
        compute_error_metrics(df, target, prediction, group_cols),
        [*group_cols, "n", "sse", "ess", "tss", "mse", "rmse"],
    )


def compute_baseline_errors(
    df: DataFrame, target: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute SSE, MSE and RMSE for a baseline that predicts each group's mean target."""
    return select_columns(
        compute_error_metrics(df, target, target, group_cols),
        [*group_cols, "n", *BASELINE_ERROR_COLUMNS],
    )


def beats_baseline(
    df: DataFrame, target: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report whether the model's RMSE is strictly below the baseline's in each group."""
    metrics_df = compute_error_metrics(df, target, prediction, group_cols)
    return metrics_df.selectExpr(
        *quote_identifiers(group_cols),
        "n",
        "rmse AS model_rmse",
        "baseline_rmse",
        "beats",
    )


def build_error_report(
    df: DataFrame, target: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report model and baseline errors side by side, with the fraction of variance explained."""
    metric_cols = [
        "n",
        *MODEL_ERROR_COLUMNS,
        *BASELINE_ERROR_COLUMNS,
        "ess",
        "tss",
        "explained_ratio",
    ]
    return select_columns(
        compute_error_metrics(df, target, prediction, group_cols),
        [*group_cols, *metric_cols],
    )


def add_baseline(df: DataFrame, target: str) -> DataFrame:
    """Append a ``baseline`` column containing the mean target of ``df``."""
    mean = df.agg(aggregates.mean(number(target))).first()[0]
    return df.withColumn("baseline", F.lit(mean).cast("double"))


def add_residuals(df: DataFrame, target: str, prediction: str) -> DataFrame:
    """Append ``baseline``, ``residual`` and ``baseline_residual``. Positive residuals indicate overprediction."""
    y = number(target)
    return add_baseline(df, target).withColumns(
        {"residual": number(prediction) - y, "baseline_residual": F.col("baseline") - y}
    )
