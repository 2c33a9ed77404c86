"""Variants of the valuation pipeline: feature selection, out-of-time backtesting and per-city models."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import metrics, scaling, selection
from tablewright.operators.grouped_regression import fit_per_group
from tablewright.operators.missing import fit_imputer
from tablewright.operators.persistence import apply_steps, load_steps, save_steps
from tablewright.operators.regression import (
    SCORE_SCHEMA,
    RegressionStudy,
    get_train_validate_scores,
)
from tablewright.operators.sampling import TRAIN, filter_split, split_by_key
from tablewright.plans.acquisition import PropertySources, get_year_bounds
from tablewright.plans.cleaning import LearnedRules, clean_period, clean_sales
from tablewright.plans.features import with_roll_features
from tablewright.plans.vocabulary import (
    CITY_ID,
    HOME_FEATURES,
    HOME_TARGET,
    PARCEL_ID,
    ROLL_FEATURES,
    ROLL_TARGET,
    SALE_KEY,
    STUDY_YEAR,
    UNKNOWN_QUALITY,
)
from tablewright.session import run_concurrently
from tablewright.sources.catalog import PROPERTIES, read_table
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import get_output_folder, write_outputs
from tablewright.sources.workspace import checkpoint

# Numeric features of the modelling table, excluding identifiers and columns that would leak the target.
CANDIDATE_FEATURES = (
    *(
        "square_feet",
        "lot_size_sqft",
        "bathrooms",
        "has_halfbath",
        "bedrooms",
        "rooms",
        "has_hottub",
        "has_pool",
    ),
    *(
        "month_sold",
        "year_built",
        "years_tax_delinquent",
        "bldg_quality_score",
        "lat",
        "long",
    ),
    *("county_orange", "county_ventura"),
)
NEXT_YEAR_START, NEXT_YEAR_END = get_year_bounds(STUDY_YEAR + 1)


def select_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = HOME_TARGET,
    candidates: Sequence[str] = CANDIDATE_FEATURES,
    k: int = 8,
    scaler: str = "minmax",
    cache_dir: str | None = None,
    refresh: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Select ``k`` features of the cleaned sales by F score and by RFE, and compare five models on each feature set.

    All steps are fitted on the train split. ``scaler`` is minmax, standard, robust or quantile. Also writes
    histograms of the candidate features before and after scaling.
    """
    homes = split_by_key(
        clean_sales(spark, data_dir, cache_dir, refresh).table(), PARCEL_ID
    )
    imputer = fit_imputer(
        filter_split(homes, TRAIN), {"bldg_quality_score": UNKNOWN_QUALITY}
    )
    homes = checkpoint(imputer.transform(homes).fillna({"bldg_quality_score": 0.0}))
    scalers = scaling.fit_scalers(filter_split(homes, TRAIN), candidates, [scaler])
    scaled_df = scalers[scaler].transform(homes)

    def write_histograms() -> None:
        histograms = scaling.compute_scaling_histograms(
            filter_split(homes, TRAIN), candidates, scalers
        )
        get_output_folder(spark, output_dir, "scaling_histograms").write(histograms)

    def evaluate_selector(method: str) -> list[tuple]:
        if method == "k_best":
            ranking = list(
                selection.compute_f_scores(
                    filter_split(scaled_df, TRAIN), candidates, target
                )
            )
        else:
            ranking = selection.rank_features_by_rfe(
                RegressionStudy(scaled_df, candidates, target, scaled=True)
            )
        selected_features = selection.select_top_features(candidates, ranking, k)
        study = RegressionStudy(
            scaled_df, selected_features, target, max_degree=2, scaled=True
        )
        scores = study.score(study.candidates()).items()
        return [
            (
                method,
                model,
                ",".join(selected_features),
                *get_train_validate_scores(by_split),
            )
            for model, by_split in scores
            if by_split[TRAIN].n
        ]

    actions = [
        partial(evaluate_selector, "k_best"),
        partial(evaluate_selector, "rfe"),
        write_histograms,
    ]
    k_best_rows, rfe_rows, _ = run_concurrently(spark, actions)
    schema = f"method string, model string, features string, {SCORE_SCHEMA}"
    return create_local_df(spark, k_best_rows + rfe_rows, schema)


def backtest_later_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = NEXT_YEAR_START,
    end: str = NEXT_YEAR_END,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict values for sales from ``start`` up to ``end`` using the study year's saved cleaning rules and model.

    Outliers are flagged but still scored. Sales that fail any other rule are quarantined, and error metrics
    are written for the non-outliers. If ``retrain`` is false, the rules and model in ``output_dir`` are reused.
    """
    sources = PropertySources.read(spark, data_dir)
    model_folder = get_output_folder(spark, output_dir, "frozen_study")
    if retrain:
        cleaning = clean_period(sources, get_year_bounds(STUDY_YEAR))
        study = RegressionStudy(
            filter_split(split_by_key(cleaning.table(), PARCEL_ID), TRAIN),
            HOME_FEATURES,
            HOME_TARGET,
            2,
        )
        save_steps(
            model_folder,
            [study.scaler, study.polynomial(2)],
            cleaning=asdict(cleaning.learned),
        )

    steps = load_steps(model_folder)
    cleaning_rules = LearnedRules.from_dict(model_folder.latest().notes["cleaning"])
    backtest_df = clean_period(sources, (start, end), cleaning_rules).judged()
    flagged_df = backtest_df.withColumn(
        "is_outlier", F.col("failed_rule").eqNullSafe("within_fences")
    )
    is_scorable = F.col("failed_rule").isNull() | F.col("is_outlier")
    predictions = apply_steps(flagged_df.where(is_scorable), steps).select(
        *SALE_KEY, HOME_TARGET, "is_outlier", "prediction"
    )
    metrics_df = metrics.compute_error_metrics(
        predictions.where("NOT is_outlier"), HOME_TARGET, "prediction"
    ).select("n", "rmse", "r2")
    quarantine_df = flagged_df.where(~is_scorable).drop("is_outlier")
    write_outputs(
        spark, output_dir, backtest_quarantine=quarantine_df, backtest_errors=metrics_df
    )
    return predictions


def city_value_models(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare per-city value models with the global model, and save each city's scaling parameters and coefficients."""
    parcels = split_by_key(
        with_roll_features(read_table(spark, data_dir, PROPERTIES)), PARCEL_ID
    )
    models_df = fit_per_group(parcels, CITY_ID, ROLL_FEATURES, ROLL_TARGET)
    stored_df = get_output_folder(spark, output_dir, "city_models").store(models_df)
    return stored_df.select(
        CITY_ID,
        "n_train",
        "n_validate",
        "rmse_train",
        "rmse_validate",
        "overall_rmse_validate",
    )


JOBS = [select_and_compare_models, backtest_later_sales, city_value_models]
