"""Data profiling jobs for the raw and cleaned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import number
from tablewright.operators import profiling, sketches
from tablewright.operators.missing import count_missing_per_row
from tablewright.operators.ordering import head_rows
from tablewright.operators.quantiles import compute_column_quantiles
from tablewright.operators.tables import (
    get_categorical_columns,
    get_numeric_columns,
    get_columns_except,
    union_all,
)
from tablewright.plans.acquisition import PropertySources, get_latest_sales
from tablewright.plans.cleaning import clean_sales
from tablewright.plans.vocabulary import PARCEL_ID, SALE_DATE, SALE_KEY
from tablewright.sources.catalog import (
    CUSTOMERS,
    FLOWERS,
    POINTS,
    PROPERTIES,
    SALES,
    get_key_columns,
    read_table,
    read_tables,
)
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import write_outputs

CONTINUOUS_COLUMNS = (
    "assessed_value",
    "taxamount",
    "finished_area",
    "lot_area",
    "latitude",
    "longitude",
)


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parcel count, total and mean assessed value, and number of parcels with a pool."""
    properties = read_table(spark, data_dir, PROPERTIES)
    return profiling.table_totals(
        properties, "assessed_value", n_with_pool=number("poolcnt") > 0
    )


def schema_profile(
    spark: SparkSession, data_dir: str, *, table: str = PROPERTIES
) -> DataFrame:
    """List each column of a source table with its position, data type, kind and number of values."""
    return profiling.schema_profile(read_table(spark, data_dir, table))


def column_nulls(
    spark: SparkSession, data_dir: str, *, table: str = PROPERTIES
) -> DataFrame:
    """Count the missing values in each column of a source table."""
    return profiling.column_nulls(read_table(spark, data_dir, table))


def row_nulls(
    spark: SparkSession, data_dir: str, *, table: str = PROPERTIES
) -> DataFrame:
    """Count the missing values in each row of a source table, highest count first."""
    return profiling.row_nulls(
        read_table(spark, data_dir, table), get_key_columns(table)
    )


def row_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of per-row null counts in the sales extract, to help choose a pruning threshold."""
    sources = PropertySources.read(spark, data_dir)
    parcels = sources.described_parcels()
    attributes = get_columns_except(parcels, [PARCEL_ID])
    # Count each parcel's nulls before the join to shuffle a single count instead of the full record.
    sales = get_latest_sales(
        parcels.select(
            PARCEL_ID, count_missing_per_row(parcels, attributes).alias("gaps")
        ),
        sources.sales,
    )
    null_count = F.col("gaps") + count_missing_per_row(sales, sources.sales.columns)
    return profiling.count_rows_by_null_count(
        sales, null_count, len(attributes) + len(sources.sales.columns)
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per table as a data quality check, including rows that differ only by key."""
    table_names = [SALES, CUSTOMERS, FLOWERS, POINTS]
    return union_all(
        profiling.duplicate_count(table, get_key_columns(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in zip(table_names, read_tables(spark, data_dir, table_names))
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean assessed value, living area, lot area and year built per city."""
    columns = ["assessed_value", "finished_area", "lot_area", "build_year"]
    return profiling.compute_group_means(
        read_table(spark, data_dir, PROPERTIES), ["regionidcity"], columns
    )


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale date and maximum estimation error for each sold parcel."""
    return profiling.compute_group_maxima(
        read_table(spark, data_dir, SALES), [PARCEL_ID], [SALE_DATE, "logerror"]
    )


def describe_numeric(
    spark: SparkSession, data_dir: str, *, table: str = PROPERTIES
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for a source table's numeric non-key columns."""
    df = read_table(spark, data_dir, table)
    return profiling.describe(df, get_numeric_columns(df, get_key_columns(table)))


def value_counts(
    spark: SparkSession, data_dir: str, *, table: str = PROPERTIES
) -> DataFrame:
    """Compute the frequency and rank of every value in each string column of a source table."""
    return profiling.value_counts(read_table(spark, data_dir, table))


def quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = CONTINUOUS_COLUMNS,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute exact percentiles of the continuous property columns."""
    column_quantiles = compute_column_quantiles(
        read_table(spark, data_dir, PROPERTIES),
        columns,
        [percent / 100 for percent in percents],
    )
    rows = [
        (name, percent, column_quantiles[name].at(percent / 100))
        for name in columns
        for percent in percents
    ]
    return create_local_df(spark, rows, "column_name string, percent int, value double")


def approx_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each numeric property attribute in a single scan, within a guaranteed rank error."""
    properties = read_table(spark, data_dir, PROPERTIES)
    probabilities = [percent / 100 for percent in percents]
    estimates = sketches.approx_quantiles(
        properties,
        get_numeric_columns(properties, [PARCEL_ID]),
        probabilities,
        rank_error,
    )
    rows = [
        (name, percent, n, value)
        for name, (n, values) in estimates.items()
        for percent, value in zip(percents, values)
    ]
    return create_local_df(
        spark, rows, "column_name string, percent int, n bigint, value double"
    )


def approx_value_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the frequent values and approximate distinct count of each string column, without shuffling strings."""
    properties = read_table(spark, data_dir, PROPERTIES)
    return sketches.find_frequent_values(
        properties, get_categorical_columns(properties), min_share, error
    )


def table_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    refresh: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the full profile of the cleaned sales as one table, and write their first rows and column types."""
    homes = clean_sales(spark, data_dir, cache_dir, refresh).table()
    write_outputs(
        spark,
        output_dir,
        first_rows=head_rows(homes, SALE_KEY, 3),
        column_types=profiling.column_types(homes),
    )
    return profiling.profile_table(homes, [PARCEL_ID])


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile of the raw customers as one table, for exploration before preprocessing."""
    return profiling.profile_table(
        read_table(spark, data_dir, CUSTOMERS), get_key_columns(CUSTOMERS)
    )


JOBS = [
    table_totals,
    schema_profile,
    column_nulls,
    row_nulls,
    row_null_counts,
    duplicate_count,
    group_mean,
    group_max,
    describe_numeric,
    value_counts,
    quantiles,
    approx_quantiles,
    approx_value_counts,
    table_summary,
    customer_summary,
]
