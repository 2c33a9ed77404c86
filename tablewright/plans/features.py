"""Feature engineering on the properties table: sampling, splitting, imputation, encoding and scaling."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import number
from tablewright.operators import encoding, sampling, scaling
from tablewright.operators.missing import (
    IMPUTE_STRATEGIES,
    drop_missing,
    fit_imputer,
    nan_to_null,
)
from tablewright.operators.sampling import (
    DEFAULT_SEED,
    SPLIT_COLUMN,
    TRAIN,
    filter_split,
    split_by_key,
)
from tablewright.operators.tables import rename_columns, select_columns
from tablewright.plans.cleaning import build_county_flags
from tablewright.plans.vocabulary import (
    CITY_ID,
    PARCEL_ID,
    ROLL_FEATURES,
    ROLL_TARGET,
    UNKNOWN_QUALITY,
)
from tablewright.session import run_concurrently
from tablewright.sources.catalog import PROPERTIES, read_table
from tablewright.sources.versions import get_output_folder

SKEWED_COLUMNS = ("finished_area", "lot_area", "build_year")


def with_roll_features(properties: DataFrame) -> DataFrame:
    """Add the derived ``has_pool`` and county flag features to the properties table."""
    return properties.withColumns(
        {"has_pool": F.coalesce(number("poolcnt"), F.lit(0.0)), **build_county_flags()}
    )


def features_and_target(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ROLL_FEATURES
) -> DataFrame:
    """Return the parcels with no missing features or target, along with their split labels."""
    parcels = split_by_key(
        with_roll_features(read_table(spark, data_dir, PROPERTIES)), PARCEL_ID
    )
    complete_parcels = drop_missing(parcels, [*features, ROLL_TARGET])
    return sampling.features_and_target(
        complete_parcels, [PARCEL_ID], features, ROLL_TARGET
    )


def sample_rows(
    spark: SparkSession, data_dir: str, *, size: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``size`` parcels."""
    parcels = read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_ID, "fips", "finished_area", "assessed_value"
    )
    return nan_to_null(sampling.sample_rows(parcels, [PARCEL_ID], size, seed))


def split_rows(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each parcel a label from a reproducible random 60/20/20 split."""
    return sampling.split_rows(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_ID), [PARCEL_ID], seed
    )


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    *,
    by: str = "regionidcity",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a reproducible 60/20/20 split of the parcels, stratified on ``by`` (city by default)."""
    parcels = select_columns(read_table(spark, data_dir, PROPERTIES), [PARCEL_ID, by])
    return sampling.split_stratified(parcels, [PARCEL_ID], by, seed)


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing building quality with each strategy, fitting on the training split."""
    quality_col = "buildingqualitytypeid"
    parcels = split_by_key(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_ID, quality_col),
        PARCEL_ID,
    )
    fit = partial(
        fit_imputer, filter_split(parcels, TRAIN), {quality_col: UNKNOWN_QUALITY}
    )
    imputers = run_concurrently(
        spark, [partial(fit, strategy) for strategy in IMPUTE_STRATEGIES]
    )
    imputed_cols = [
        imputer.filled(quality_col).alias(f"quality_{name}")
        for name, imputer in zip(IMPUTE_STRATEGIES, imputers)
    ]
    return parcels.select(PARCEL_ID, SPLIT_COLUMN, *imputed_cols)


def one_hot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    wide: bool = True,
) -> DataFrame:
    """Write the properties with city one-hot encoded, and return each parcel's active indicator column.

    With ``wide=False``, only the index of that column is stored, which scales to any number of cities.
    """
    properties = read_table(spark, data_dir, PROPERTIES)
    prefix = "city_id_"
    sparse_encoder = encoding.fit_sparse_one_hot(properties, CITY_ID)
    indexed = sparse_encoder.transform(properties)
    encoded = sparse_encoder.encoder(prefix).widen(indexed) if wide else indexed
    get_output_folder(spark, output_dir, "encoded_properties").write(encoded)
    return indexed.selectExpr(
        PARCEL_ID,
        f"{CITY_ID} AS city_id",
        f"if(hot_position IS NULL, NULL, '{prefix}' || {CITY_ID}) AS hot_column",
        "hot_position",
        f"{sparse_encoder.n_indicators} AS n_indicators",
    )


def polynomial_features(
    spark: SparkSession, data_dir: str, *, degree: int = 2
) -> DataFrame:
    """Generate polynomial features from bathrooms (a), bedrooms (b) and living area (c)."""
    aliases = {"bathroomcnt": "a", "bedroomcnt": "b", "finished_area": "c"}
    parcels = rename_columns(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_ID, *aliases), aliases
    )
    return encoding.polynomial_features(
        parcels, list(aliases.values()), degree, keep=[PARCEL_ID]
    )


def scale_minmax(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = SKEWED_COLUMNS
) -> DataFrame:
    """Min-max scale features in all splits using the training split's range."""
    return _scale_with_train_fit(spark, data_dir, columns, scaling.fit_minmax)


def scale_standard(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = SKEWED_COLUMNS
) -> DataFrame:
    """Standardise features in all splits using the training split's mean and standard deviation."""
    return _scale_with_train_fit(spark, data_dir, columns, scaling.fit_standard)


def scale_robust(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = SKEWED_COLUMNS
) -> DataFrame:
    """Scale features in all splits using the training split's median and interquartile range."""
    return _scale_with_train_fit(spark, data_dir, columns, scaling.fit_robust)


def scale_quantile(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = SKEWED_COLUMNS
) -> DataFrame:
    """Map features in all splits to [0, 1] using the training split's quantiles."""
    return _scale_with_train_fit(spark, data_dir, columns, scaling.fit_quantile)


def scaling_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("finished_area", "lot_area"),
    scalers: Sequence[str] = scaling.SCALER_NAMES,
    bins: int = 10,
) -> DataFrame:
    """Compute feature histograms before and after each of the named scalers, to help choose one."""
    features_df = select_columns(read_table(spark, data_dir, PROPERTIES), columns)
    return scaling.compute_scaling_histograms(
        features_df, columns, scaling.fit_scalers(features_df, columns, scalers), bins
    )


def _scale_with_train_fit(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    fit: Callable[..., scaling.Scaler],
) -> DataFrame:
    parcels = select_columns(
        split_by_key(read_table(spark, data_dir, PROPERTIES), PARCEL_ID),
        [PARCEL_ID, SPLIT_COLUMN, *columns],
    )
    return fit(filter_split(parcels, TRAIN), columns).transform(parcels)


JOBS = [
    features_and_target,
    sample_rows,
    split_rows,
    split_stratified,
    impute,
    one_hot,
    polynomial_features,
    scale_minmax,
    scale_standard,
    scale_robust,
    scale_quantile,
    scaling_effect,
]
