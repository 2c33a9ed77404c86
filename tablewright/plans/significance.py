"""Hypothesis testing and feature selection jobs for the properties and sales tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import extract_month
from tablewright.operators import anova, correlation, selection
from tablewright.operators.regression import RegressionStudy
from tablewright.operators.sampling import SPLIT_COLUMN
from tablewright.plans.features import features_and_target, with_roll_features
from tablewright.plans.vocabulary import (
    PARCEL_ID,
    ROLL_FEATURES,
    ROLL_TARGET,
    SALE_DATE,
)
from tablewright.sources.catalog import PROPERTIES, SALES, read_table, read_tables
from tablewright.sources.literal import create_local_df

TESTED_FEATURES = (
    "finished_area",
    "lot_area",
    "bathroomcnt",
    "bedroomcnt",
    "build_year",
    "assessmentyear",
    "poolcnt",
)
AREA_COLUMNS = ("fips", "regionidcity", "regionidzip")


def pearson_test(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = TESTED_FEATURES
) -> DataFrame:
    """Test each feature for linear correlation with property value."""
    return correlation.pearson_test(
        read_table(spark, data_dir, PROPERTIES), features, ROLL_TARGET
    )


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA comparing the mean value of properties with and without a pool."""
    properties = with_roll_features(read_table(spark, data_dir, PROPERTIES))
    result = anova.compare_levels(properties, "has_pool", [1, 0], ROLL_TARGET)
    schema = "n_pool bigint, n_no_pool bigint, mean_pool double, mean_no_pool double, f_stat double, p_value double"
    return create_local_df(
        spark,
        [
            (
                *result.sizes.values(),
                *result.means.values(),
                result.f_stat,
                result.p_value,
            )
        ],
        schema,
    )


def anova_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the price estimate's log error differs by county, city, ZIP code or month."""
    sales, properties = read_tables(spark, data_dir, [SALES, PROPERTIES])
    month = extract_month(SALE_DATE)
    sales_with_month = sales.select(
        PARCEL_ID, "logerror", F.when(month.between(1, 12), month).alias("month")
    )
    # Pre-aggregate to one row per parcel and month, so parcels with many sales do not inflate the join.
    monthly_moments = anova.compute_partial_moments(
        sales_with_month, [PARCEL_ID, "month"], "logerror"
    )
    return anova.anova_from_moments(
        monthly_moments.join(properties.select(PARCEL_ID, *AREA_COLUMNS), PARCEL_ID),
        [*AREA_COLUMNS, "month"],
    )


def f_score_ranking(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ROLL_FEATURES
) -> DataFrame:
    """Rank features by univariate F score against property value."""
    ranked_scores = enumerate(
        _compute_f_scores(spark, data_dir, features).items(), start=1
    )
    rows = [(name, rank, score) for rank, (name, score) in ranked_scores]
    return create_local_df(
        spark, rows, "feature string, feature_rank int, f_score double"
    )


def select_k_best(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ROLL_FEATURES,
    k: int = 3
) -> DataFrame:
    """Select the ``k`` features with the highest F scores, preserving input order."""
    return _build_selection_table(
        spark, features, list(_compute_f_scores(spark, data_dir, features)), k
    )


def rfe_ranking(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ROLL_FEATURES
) -> DataFrame:
    """Rank features by recursive feature elimination (RFE) on a linear model of property value."""
    rows = [
        (name, rank)
        for rank, name in enumerate(
            _rank_features_by_rfe(spark, data_dir, features), start=1
        )
    ]
    return create_local_df(spark, rows, "feature string, feature_rank int")


def select_by_rfe(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ROLL_FEATURES,
    k: int = 3
) -> DataFrame:
    """Select ``k`` features by recursive feature elimination, preserving input order."""
    return _build_selection_table(
        spark, features, _rank_features_by_rfe(spark, data_dir, features), k
    )


def feature_selection_curve(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ROLL_FEATURES
) -> DataFrame:
    """Compare F score and RFE selection by linear model error at each feature count."""
    return selection.compute_selection_curve(
        features_and_target(spark, data_dir, features=features), features, ROLL_TARGET
    )


def _compute_f_scores(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> dict[str, float]:
    return selection.compute_f_scores(
        features_and_target(spark, data_dir, features=features), features, ROLL_TARGET
    )


def _rank_features_by_rfe(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> list[str]:
    all_parcels = features_and_target(spark, data_dir, features=features).drop(
        SPLIT_COLUMN
    )
    return selection.rank_features_by_rfe(
        RegressionStudy(all_parcels, features, ROLL_TARGET)
    )


def _build_selection_table(
    spark: SparkSession, features: Sequence[str], ranking: list[str], k: int
) -> DataFrame:
    rows = [
        (name, features.index(name) + 1)
        for name in selection.select_top_features(features, ranking, k)
    ]
    return create_local_df(spark, rows, "feature string, position int")


JOBS = [
    pearson_test,
    anova_oneway,
    anova_by_category,
    f_score_ranking,
    select_k_best,
    rfe_ranking,
    select_by_rfe,
    feature_selection_curve,
]
