"""Jobs that train, compare, evaluate and apply property value models."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.encoding import OneHotEncoder
from tablewright.operators.kmeans import CLUSTER_COLUMN, fit_kmeans
from tablewright.operators.metrics import add_residuals
from tablewright.operators.persistence import apply_steps, load_steps, save_steps
from tablewright.operators.regression import (
    SCORE_SCHEMA,
    RegressionStudy,
    select_best_model,
    build_comparison_table,
    build_split_scores_table,
    get_train_validate_scores,
)
from tablewright.operators.sampling import (
    DEFAULT_SEED,
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    VALIDATE,
    filter_split,
    split_by_key,
)
from tablewright.plans.cleaning import clean_sales, split_and_impute
from tablewright.plans.features import features_and_target, with_roll_features
from tablewright.plans.vocabulary import (
    HOME_FEATURES,
    HOME_TARGET,
    LOCATION_COLUMNS,
    PARCEL_ID,
    ROLL_FEATURES,
    ROLL_TARGET,
    SALE_KEY,
)
from tablewright.sources.catalog import PROPERTIES, SALES, read_tables
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import get_output_folder, write_outputs
from tablewright.sources.workspace import make_temp_path

log = logging.getLogger(__name__)


def fit_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline model that predicts the training mean for every parcel."""
    study = _build_roll_study(spark, data_dir)
    return build_comparison_table(spark, study.score({"baseline": study.baseline()}))


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model of value on the properties table and return its scaled-feature coefficients and error metrics."""
    study = _build_roll_study(spark, data_dir)
    model = study.ols()
    scores = get_train_validate_scores(study.score({"ols": model})["ols"])
    rows = [(*coefficient, *scores) for coefficient in model.coefficients()]
    return create_local_df(
        spark, rows, f"term string, coefficient double, {SCORE_SCHEMA}"
    )


def fit_lasso(
    spark: SparkSession, data_dir: str, *, alphas: Sequence[int] = (1, 100, 1000, 10000)
) -> DataFrame:
    """Fit a lasso model for each alpha and return coefficients and RMSE to show the sparsity/error trade-off."""
    study = _build_roll_study(spark, data_dir)
    models = {alpha: study.lasso(alpha) for alpha in alphas}
    rows = [
        (alpha, *coefficient, scores[TRAIN].rmse, scores[VALIDATE].rmse)
        for alpha, scores in study.score(models).items()
        for coefficient in models[alpha].coefficients()
    ]
    schema = "alpha int, term string, coefficient double, rmse_train double, rmse_validate double"
    return create_local_df(spark, rows, schema)


def fit_polynomial(
    spark: SparkSession,
    data_dir: str,
    *,
    max_degree: int = 3,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Evaluate polynomial models of increasing degree on the cleaned sales to find where overfitting starts."""
    study = RegressionStudy(
        _load_split_homes(spark, data_dir, cache_dir, refresh),
        HOME_FEATURES,
        HOME_TARGET,
        max_degree,
    )
    scores = study.score(
        {degree: study.polynomial(degree) for degree in range(1, max_degree + 1)}
    )
    rows = [
        (degree, *get_train_validate_scores(by_split))
        for degree, by_split in scores.items()
    ]
    return create_local_df(spark, rows, f"degree int, {SCORE_SCHEMA}")


def fit_tweedie(
    spark: SparkSession,
    data_dir: str,
    *,
    powers: Sequence[float] = (0.0, 1.0, 1.5, 2.0),
    alphas: Sequence[float] = (0.0, 1.0),
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Evaluate Tweedie GLMs, from normal to gamma, on the cleaned sales with a positive property value."""
    homes = _load_split_homes(spark, data_dir, cache_dir, refresh).where(
        F.col(HOME_TARGET) > 0
    )
    study = RegressionStudy(homes, HOME_FEATURES, HOME_TARGET)
    param_grid = list(product(powers, alphas))
    scores = study.score(dict(zip(param_grid, study.tweedie(param_grid))))
    rows = [
        (*params, *get_train_validate_scores(by_split))
        for params, by_split in scores.items()
    ]
    return create_local_df(spark, rows, f"power double, alpha double, {SCORE_SCHEMA}")


def compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = HOME_FEATURES,
    alpha: float = 1.0,
    degree: int = 2,
    power: float = 0.0,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Compare the mean baseline and four regressors on the train and validation splits of the cleaned sales.

    ``alpha`` is the lasso penalty, ``degree`` is the polynomial degree and ``power`` is the GLM's variance power.
    """
    study = RegressionStudy(
        _load_split_homes(spark, data_dir, cache_dir, refresh),
        features,
        HOME_TARGET,
        degree,
    )
    return build_comparison_table(
        spark, study.score(study.candidates(alpha=alpha, power=power))
    )


def holdout_report(
    spark: SparkSession,
    data_dir: str,
    *,
    degree: int = 2,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Report the polynomial model's error metrics on the train split and the held-out test split."""
    study = RegressionStudy(
        _load_split_homes(spark, data_dir, cache_dir, refresh),
        HOME_FEATURES,
        HOME_TARGET,
        degree,
    )
    return build_split_scores_table(
        spark, study.score({degree: study.polynomial(degree)})[degree], [TRAIN, TEST]
    )


def polynomial_residuals(
    spark: SparkSession,
    data_dir: str,
    *,
    degree: int = 2,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Compute the residuals of the polynomial model and the mean baseline for each sale in the test split."""
    homes = _load_split_homes(spark, data_dir, cache_dir, refresh)
    study = RegressionStudy(
        filter_split(homes, TRAIN), HOME_FEATURES, HOME_TARGET, degree
    )
    predictions = study.predict(
        filter_split(homes, TEST), study.polynomial(degree), "yhat"
    )
    eval_df = predictions.selectExpr(*SALE_KEY, f"double({HOME_TARGET}) AS y", "yhat")
    return add_residuals(eval_df, "y", "yhat").drop("baseline")


def cluster_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 7,
    seed: int = DEFAULT_SEED,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Compare OLS models on the cleaned sales with and without one-hot encoded location clusters."""
    homes = _load_split_homes(spark, data_dir, cache_dir, refresh)
    kmeans_model = fit_kmeans(
        filter_split(homes, TRAIN), LOCATION_COLUMNS, k, seed=seed
    )
    encoder = OneHotEncoder(CLUSTER_COLUMN, list(range(k)), prefix="in_cluster_")
    study = RegressionStudy(
        apply_steps(homes, [kmeans_model, encoder]),
        [*HOME_FEATURES, *encoder.indicators],
        HOME_TARGET,
    )
    models = {
        "without_clusters": study.ols(HOME_FEATURES),
        "with_clusters": study.ols(),
    }
    return build_comparison_table(spark, study.score(models))


def predict_property_values(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    refresh: bool = False,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline: extract, clean, split, compare five models and score every sale with the best one.

    The model is selected on the validation split. Writes the predictions, the model comparison and the selected
    model's test metrics. An earlier run's extract is reused only if ``cache_dir`` points to it.
    """
    cache_dir = cache_dir or make_temp_path(spark, "extract_cache")
    homes = split_and_impute(
        clean_sales(spark, data_dir, cache_dir, refresh, strict=strict).table(), seed
    )
    study = RegressionStudy(homes, HOME_FEATURES, HOME_TARGET, max_degree=2)
    models = study.candidates()
    scores = study.score(models)
    best_name = select_best_model(scores)
    log.info(
        "chose %s; on test its RMSE is %s and its R2 is %s",
        best_name,
        scores[best_name][TEST].rmse,
        scores[best_name][TEST].r2,
    )

    model_column = F.lit(best_name).alias("model")
    outputs = write_outputs(
        spark,
        output_dir,
        predictions=study.predict(homes, models[best_name]).select(
            *SALE_KEY, HOME_TARGET, SPLIT_COLUMN, model_column, "prediction"
        ),
        model_comparison=build_comparison_table(spark, scores),
        test_errors=build_split_scores_table(spark, scores[best_name], [TEST]).select(
            model_column, "*"
        ),
    )
    return outputs["predictions"]


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Train and save a model on sold parcels, then reload it to predict the value of every unsold parcel.

    If ``retrain`` is false, the model that an earlier run saved in ``output_dir`` is reused.
    """
    properties, sales = read_tables(spark, data_dir, [PROPERTIES, SALES])
    parcels = with_roll_features(properties).select(
        PARCEL_ID, *ROLL_FEATURES, ROLL_TARGET
    )
    sold_ids = sales.select(PARCEL_ID).distinct()
    model_folder = get_output_folder(spark, output_dir, "value_model")
    if retrain:
        study = RegressionStudy(
            parcels.join(sold_ids, PARCEL_ID, "left_semi"), ROLL_FEATURES, ROLL_TARGET
        )
        save_steps(model_folder, [study.scaler, study.ols()])
    return apply_steps(
        parcels.join(sold_ids, PARCEL_ID, "left_anti"), load_steps(model_folder)
    ).select(PARCEL_ID, "prediction")


def _build_roll_study(spark: SparkSession, data_dir: str) -> RegressionStudy:
    return RegressionStudy(
        features_and_target(spark, data_dir), ROLL_FEATURES, ROLL_TARGET
    )


def _load_split_homes(
    spark: SparkSession, data_dir: str, cache_dir: str | None, refresh: bool
) -> DataFrame:
    return split_by_key(
        clean_sales(spark, data_dir, cache_dir, refresh).table(), PARCEL_ID
    )


JOBS = [
    fit_baseline,
    fit_ols,
    fit_lasso,
    fit_polynomial,
    fit_tweedie,
    compare_models,
    holdout_report,
    polynomial_residuals,
    cluster_regression,
    predict_property_values,
    score_saved_model,
]
