"""Aggregates for exploratory charts, computed on the full dataset and small enough for any plotting tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import correlation, distributions, histograms
from tablewright.operators.missing import fill_constants
from tablewright.operators.tables import (
    lookup_name,
    get_numeric_columns,
    get_columns_except,
    unpivot_numeric,
)
from tablewright.plans.cleaning import clean_sales
from tablewright.plans.features import with_roll_features
from tablewright.plans.vocabulary import FLOWER_FEATURES, HOME_TARGET, ROLL_TARGET
from tablewright.sources.catalog import (
    CUSTOMERS,
    FLOWERS,
    PROPERTIES,
    read_keyed,
    read_table,
)

CHARTED_COLUMNS = (
    "finished_area",
    "lot_area",
    "build_year",
    "bedroomcnt",
    "assessmentyear",
    "poolcnt",
)
CONTINUOUS_FEATURES = ("square_feet", "lot_size_sqft", "year_built", "lat", "long")


def histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = CHARTED_COLUMNS,
    bins: int | None = None,
) -> DataFrame:
    """Compute histograms of property columns. The bin count is inferred per column unless ``bins`` is given."""
    return histograms.histogram(read_table(spark, data_dir, PROPERTIES), columns, bins)


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram, box plot statistics and mean of property value in one table."""
    return distributions.summarize_distribution(
        read_table(spark, data_dir, PROPERTIES), ROLL_TARGET
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of property value, grouped separately by ``has_pool`` and by city."""
    categories = {"has_pool": "has_pool", "city": "regionidcity"}
    properties = with_roll_features(read_table(spark, data_dir, PROPERTIES))
    unpivoted_df = unpivot_numeric(
        properties, list(categories.values()), [ROLL_TARGET]
    ).withColumnRenamed("value", "level")
    stats_df = distributions.box_stats(unpivoted_df, ROLL_TARGET, ["position", "level"])
    return stats_df.select(
        lookup_name(list(categories)).alias("category"),
        *get_columns_except(stats_df, ["position"]),
    )


def customer_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric customer column to detect outliers before clustering."""
    customers = read_keyed(spark, data_dir, CUSTOMERS)
    numeric_columns = get_numeric_columns(customers.rows, [customers.key])
    stats_df = distributions.box_stats(
        unpivot_numeric(customers.rows, numeric_columns), "value", ["position"]
    )
    return stats_df.select(
        lookup_name(numeric_columns).alias("column_name"),
        *get_columns_except(stats_df, ["position"]),
    )


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute letter-value (boxen plot) statistics of property value by county."""
    return distributions.letter_values(
        read_table(spark, data_dir, PROPERTIES), ROLL_TARGET, ["fips"]
    )


def group_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of property value by county for a violin plot."""
    return distributions.density_curves(
        read_table(spark, data_dir, PROPERTIES), ROLL_TARGET, ["fips"]
    )


def category_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = ("county", "ac_type", "has_pool"),
    measures: Sequence[str] = (HOME_TARGET, "square_feet"),
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Compute box plot, letter-value and density statistics for each (category, measure) in the cleaned sales."""
    cleaned_sales = clean_sales(spark, data_dir, cache_dir, refresh).table()
    return distributions.category_profiles(cleaned_sales, categories, measures)


def trend_line(
    spark: SparkSession, data_dir: str, *, feature: str = "finished_area"
) -> DataFrame:
    """Fit an OLS trend line of property value against one property feature, with a 95% confidence band."""
    trend_df = correlation.fit_trend_lines(
        read_table(spark, data_dir, PROPERTIES), [feature], ROLL_TARGET
    )
    return trend_df.drop("feature", "slope", "intercept")


def feature_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = CONTINUOUS_FEATURES,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Fit property value trend lines with 95% confidence bands for each continuous feature in the cleaned sales."""
    return correlation.fit_trend_lines(
        clean_sales(spark, data_dir, cache_dir, refresh).table(), features, HOME_TARGET
    )


def pair_density(spark: SparkSession, data_dir: str, *, bins: int = 20) -> DataFrame:
    """Compute the joint distribution of each pair of flower features by species."""
    flowers = fill_constants(
        read_table(spark, data_dir, FLOWERS), {"species": "(missing)"}
    )
    return histograms.pair_density(flowers, FLOWER_FEATURES, ["species"], bins)


JOBS = [
    histogram,
    target_distribution,
    box_stats,
    customer_box_stats,
    letter_values,
    group_density,
    category_profiles,
    trend_line,
    feature_trends,
    pair_density,
]
