"""Fit and compare regression models across train / validate / test splits."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.scalars import number
from tablewright.functions.sql_text import double
from tablewright.operators.correlation import compute_pair_moments
from tablewright.operators.encoding import monomials, polynomial_terms
from tablewright.operators.least_squares import Scatter, compute_scatter_by_split
from tablewright.operators.metrics import Score
from tablewright.operators.missing import drop_missing
from tablewright.operators.sampling import (
    SPLIT_COLUMN,
    SPLITS,
    TRAIN,
    VALIDATE,
    features_and_target,
    filter_split,
)
from tablewright.operators.scaling import LinearScaler, fit_minmax, build_minmax_scaler
from tablewright.operators.tweedie import fit_log_link
from tablewright.sources.literal import create_local_df

SCORE_SCHEMA = (
    "rmse_train double, r2_train double, rmse_validate double, r2_validate double"
)


@dataclass(frozen=True)
class LinearModel:
    """A model with an intercept and one weight per polynomial term. Predicts null if fitted on empty data."""

    features: list[str]
    intercept: float | None
    weights: list[float]
    degree: int = 1
    log_link: bool = False

    def coefficients(self) -> list[tuple[str, float | None]]:
        """Return (name, coefficient) pairs for the intercept and each term."""
        names = [
            "intercept",
            *(name for name, _ in polynomial_terms(self.features, self.degree)),
        ]
        values = (
            [self.intercept, *self.weights]
            if self.intercept is not None
            else [None] * len(names)
        )
        return list(zip(names, values))

    def prediction(self) -> Column:
        """Return the prediction as a column expression that is null where a feature is missing."""
        terms = zip(self.weights, polynomial_terms(self.features, self.degree))
        predictor_sql = sql_text.total(
            [
                double(self.intercept),
                *(f"{double(w)} * {term_sql}" for w, (_, term_sql) in terms),
            ]
        )
        return F.expr(f"exp({predictor_sql})" if self.log_link else predictor_sql)

    def transform(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add the prediction column."""
        return df.withColumn(output_column, self.prediction())


def fit_line(train: DataFrame, feature: str, target: str) -> LinearModel:
    """Fit a least-squares line on one unscaled feature, falling back to the target mean if the feature is constant."""
    moments = compute_pair_moments(train, [feature], target)[feature]
    return LinearModel([feature], moments.intercept, [moments.slope])


class RegressionStudy:
    """Fit multiple models of one target on the train split and score them on all splits.

    Rows with a missing feature or target are dropped. Without a ``split`` column, all rows are used
    for training. Models expect features min-max scaled by ``scaler``; pass ``scaled=True`` to use
    already scaled features as is. Initialization scans the data once, or twice if ``max_degree``
    exceeds 1. Only log-link models need further scans. Intercepts are not regularized, and
    collinear terms get the minimum-norm weights.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        max_degree: int = 1,
        *,
        scaled: bool = False,
    ):
        self.features = list(features)
        self.target = target
        self.max_degree = max_degree
        split_df = (
            df
            if SPLIT_COLUMN in df.columns
            else df.withColumn(SPLIT_COLUMN, F.lit(TRAIN))
        )
        self._rows = drop_missing(features_and_target(split_df, [], features, target))
        if scaled:
            self.scaler = LinearScaler({}, {})
            self._scatters = compute_scatter_by_split(
                self._rows, features, target, max_degree
            )
        else:
            self.scaler, self._scatters = (
                self._scan() if max_degree == 1 else self._scale_then_scan()
            )

    def baseline(self) -> LinearModel:
        """Return a baseline model that predicts the training mean."""
        return self.ols([])

    def ols(
        self, features: Sequence[str] | None = None, *, ridge: float = 0.0
    ) -> LinearModel:
        """Fit least squares on ``features`` (all by default), minimizing ``MSE + ridge * sum(w^2)``."""
        term_indices = [
            self.features.index(name)
            for name in (self.features if features is None else features)
        ]
        return self._model(lambda scatter: scatter.least_squares(term_indices, ridge))

    def lasso(self, alpha: float = 1.0) -> LinearModel:
        """Fit a lasso model, minimizing ``SSE / (2n) + alpha * sum(|w|)``."""
        if alpha < 0:
            raise ValueError(f"alpha must not be negative, got {alpha}")
        return self._model(lambda scatter: scatter.lasso(len(self.features), alpha))

    def polynomial(self, degree: int = 2) -> LinearModel:
        """Fit least squares on all polynomial terms up to ``degree``."""
        if degree > self.max_degree:
            raise ValueError(
                f"the study covers degrees up to {self.max_degree}, not {degree}"
            )
        term_indices = range(len(monomials(len(self.features), degree)))
        return self._model(lambda scatter: scatter.least_squares(term_indices), degree)

    def tweedie(self, param_grid: Sequence[tuple[float, float]]) -> list[LinearModel]:
        """Fit one Tweedie GLM per (power, alpha), with an identity link for power 0 and a log link for power >= 1."""
        if not all(
            (power == 0 or power >= 1) and alpha >= 0 for power, alpha in param_grid
        ):
            raise ValueError(
                f"power must be 0 or at least 1, and alpha not negative; got {param_grid}"
            )
        models = {(power, alpha): self.ols(ridge=alpha) for power, alpha in param_grid}
        log_link_params = [(power, alpha) for power, alpha in param_grid if power]
        # A constant target gives the same prediction under any link, and the models above fit it without rounding error.
        if (
            log_link_params
            and TRAIN in self._scatters
            and self._scatters[TRAIN].total_squares
        ):
            train = self.scaler.transform(filter_split(self._rows, TRAIN))
            fits = fit_log_link(
                train,
                self.features,
                self.target,
                self._scatters[TRAIN],
                log_link_params,
            )
            for params, (intercept, weights) in zip(log_link_params, fits):
                models[params] = LinearModel(
                    self.features, intercept, weights.tolist(), log_link=True
                )
        return [models[power, alpha] for power, alpha in param_grid]

    def candidates(
        self, *, alpha: float = 1.0, power: float = 0.0
    ) -> dict[str, LinearModel]:
        """Fit the mean baseline and one regressor of each type, simplest first."""
        return {
            "baseline": self.baseline(),
            "ols": self.ols(),
            "LassoLars": self.lasso(alpha),
            "Polynomial Regression": self.polynomial(self.max_degree),
            "GLM": self.tweedie([(power, 0.0)])[0],
        }

    def score(
        self, models: Mapping[object, LinearModel]
    ) -> dict[object, dict[str, Score]]:
        """Return each model's scores by split, using the same keys as ``models``."""
        log_link_sse = self._scan_errors(
            {key: model for key, model in models.items() if model.log_link}
        )
        scores = {key: dict.fromkeys(SPLITS, Score()) for key in models}
        for key, model in models.items():
            for split, scatter in self._scatters.items():
                if model.log_link or model.intercept is None:
                    sse = log_link_sse.get((key, split))
                else:
                    sse = scatter.squared_error(
                        model.intercept, np.array(model.weights)
                    )
                scores[key][split] = Score.of(scatter.n, sse, scatter.total_squares)
        return scores

    def predict(
        self, df: DataFrame, model: LinearModel, output_column: str = "prediction"
    ) -> DataFrame:
        """Replace the raw features with their scaled values and add the model's prediction."""
        return model.transform(self.scaler.transform(df), output_column)

    def _scan(self) -> tuple[LinearScaler, dict[str, Scatter]]:
        """Fit the scaler and compute the degree-1 scatter matrices in a single scan.

        Scaling is linear, so it can be applied to the matrices after the scan.
        """
        raw_scatters = compute_scatter_by_split(self._rows, self.features, self.target)
        if TRAIN not in raw_scatters:
            return build_minmax_scaler(self.features, {}), raw_scatters
        ranges = zip(
            raw_scatters[TRAIN].low.tolist(), raw_scatters[TRAIN].high.tolist()
        )
        scaler = build_minmax_scaler(self.features, dict(zip(self.features, ranges)))
        centres = list(scaler.centres.values())
        spreads = list(scaler.spreads.values())
        return scaler, {
            split: scatter.rescaled(centres, spreads)
            for split, scatter in raw_scatters.items()
        }

    def _scale_then_scan(self) -> tuple[LinearScaler, dict[str, Scatter]]:
        scaler = fit_minmax(filter_split(self._rows, TRAIN), self.features)
        if None in scaler.centres.values():
            return self._scan()
        return scaler, compute_scatter_by_split(
            scaler.transform(self._rows), self.features, self.target, self.max_degree
        )

    def _model(
        self, solve: Callable[[Scatter], np.ndarray], degree: int = 1
    ) -> LinearModel:
        train_scatter = self._scatters.get(TRAIN)
        if train_scatter is None:
            return LinearModel(self.features, None, [], degree)
        weights = solve(train_scatter)[: len(monomials(len(self.features), degree))]
        return LinearModel(
            self.features, train_scatter.intercept(weights), weights.tolist(), degree
        )

    def _scan_errors(
        self, models: Mapping[object, LinearModel]
    ) -> dict[tuple[object, str], float]:
        """Compute the sum of squared errors for each model and split in a single aggregation."""
        if not models:
            return {}
        sse_aggs = [
            F.sum((model.prediction() - number(self.target)) ** 2)
            for model in models.values()
        ]
        rows = (
            self.scaler.transform(self._rows)
            .groupBy(SPLIT_COLUMN)
            .agg(*sse_aggs)
            .collect()
        )
        return {
            (key, split): sse
            for split, *errors in rows
            for key, sse in zip(models, errors)
        }


def get_train_validate_scores(scores: Mapping[str, Score]) -> tuple[float | None, ...]:
    """Return one model's training and validation metrics in ``SCORE_SCHEMA`` order."""
    return (
        scores[TRAIN].rmse,
        scores[TRAIN].r2,
        scores[VALIDATE].rmse,
        scores[VALIDATE].r2,
    )


def build_comparison_table(
    spark: SparkSession, scores: Mapping[str, Mapping[str, Score]]
) -> DataFrame:
    """Build a DataFrame of training and validation metrics with one row per model."""
    rows = [
        (name, *get_train_validate_scores(split_scores))
        for name, split_scores in scores.items()
    ]
    return create_local_df(spark, rows, f"model string, {SCORE_SCHEMA}")


def build_split_scores_table(
    spark: SparkSession, scores: Mapping[str, Score], splits: Sequence[str]
) -> DataFrame:
    """Build a DataFrame of one model's metrics with one row per split."""
    rows = [
        (split, scores[split].n, scores[split].rmse, scores[split].r2)
        for split in splits
    ]
    return create_local_df(
        spark, rows, "split string, n bigint, rmse double, r2 double"
    )


def select_best_model(scores: Mapping[str, Mapping[str, Score]]) -> str:
    """Return the name of the model with the lowest validation RMSE.

    On a tie or without validation rows, the first model is chosen.
    """
    return min(scores, key=lambda name: scores[name][VALIDATE].rmse or 0.0)
