"""Ingestion and export jobs: the property sales extract, source joins, caching and CSV output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import number
from tablewright.operators import joins
from tablewright.operators.missing import (
    drop_missing,
    empty_strings_to_null,
    nan_to_null,
)
from tablewright.operators.profiling import count_row_occurrences
from tablewright.operators.tables import select_columns
from tablewright.plans.vocabulary import PARCEL_ID, SALE_DATE, STUDY_YEAR
from tablewright.sources.cache import CachedRows, read_through_cache
from tablewright.sources.catalog import (
    LOOKUP_TABLES,
    CUSTOMERS,
    PRIMARY_KEYS,
    PROPERTIES,
    SALES,
    read_keyed,
    read_table,
    read_tables,
)
from tablewright.sources.versions import get_output_folder
from tablewright.sources.workspace import make_temp_path


def get_year_bounds(year: int) -> tuple[str, str]:
    """Return the first day of ``year`` and of the following year. Sale dates are compared as strings."""
    return f"{year:04d}-01-01", f"{year + 1:04d}-01-01"


def get_latest_sales(
    parcels: DataFrame,
    sales: DataFrame,
    period: tuple[str, str] = get_year_bounds(STUDY_YEAR),
    *,
    merge_copies: bool = False,
) -> DataFrame:
    """Return each given parcel's sales on its latest sale date in ``period``, with the parcel columns appended.

    With ``merge_copies``, identical sales are deduplicated and counted in a ``copies`` column.
    """
    period_sales = joins.filter_time_range(nan_to_null(sales), SALE_DATE, *period)
    latest_sales, group_sizes = joins.max_rows_and_group_sizes(
        period_sales, [PARCEL_ID], SALE_DATE
    )
    return joins.skew_join(
        count_row_occurrences(latest_sales) if merge_copies else latest_sales,
        parcels,
        [PARCEL_ID],
        origin=group_sizes,
    )


@dataclass(frozen=True)
class PropertySources:
    """The extract's nine source tables. ``code_tables`` maps each join key to its lookup table."""

    sales: DataFrame
    properties: DataFrame
    code_tables: dict[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "PropertySources":
        """Read the source tables using their declared schemas."""
        sales, properties, *lookups = read_tables(
            spark, data_dir, [SALES, PROPERTIES, *LOOKUP_TABLES]
        )
        return cls(
            sales,
            properties,
            {PRIMARY_KEYS[name]: table for name, table in zip(LOOKUP_TABLES, lookups)},
        )

    def described_parcels(self) -> DataFrame:
        """Join all properties to their lookup descriptions, converting empty strings to null."""
        return empty_strings_to_null(
            joins.join_lookups(self.properties, self.code_tables)
        )

    def extract(self, year: int = STUDY_YEAR) -> DataFrame:
        """Join the year's latest sales to properties and lookups, converting NaN and empty strings to null."""
        latest_sales = get_latest_sales(
            self.properties, self.sales, get_year_bounds(year)
        )
        return empty_strings_to_null(
            nan_to_null(joins.join_lookups(latest_sales, self.code_tables))
        )


def load_cached_customers(
    spark: SparkSession, data_dir: str, cache_dir: str | None, refresh: bool = False
) -> CachedRows:
    """Load customers via a read-through CSV cache. The cache is reused only if ``cache_dir`` is given."""
    cache_path = cache_dir or make_temp_path(spark, "customer_cache")
    return read_through_cache(
        spark,
        cache_path,
        lambda: read_table(spark, data_dir, CUSTOMERS),
        refresh=refresh,
    )


def acquire_property_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    year: int = STUDY_YEAR,
    refresh: bool = False,
) -> DataFrame:
    """Extract each parcel's latest sale of the year with its property record and seven lookup descriptions.

    The raw extract is cached as CSV in ``cache_dir``, so later runs with that directory skip the source reads.
    """

    def build_extract() -> DataFrame:
        return PropertySources.read(spark, data_dir).extract(year)

    return read_through_cache(
        spark,
        cache_dir or make_temp_path(spark, "extract_cache"),
        build_extract,
        refresh=refresh,
    ).rows


def cached_source(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Warm the customer cache, then read from it. The ``from_cache`` column indicates a cache hit."""
    cache_path = cache_dir or make_temp_path(spark, "customer_cache")
    load_cached_customers(spark, data_dir, cache_path, refresh)
    cached = load_cached_customers(spark, data_dir, cache_path)
    return cached.rows.withColumn("from_cache", F.lit(cached.from_cache))


def keyed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers with the primary key first, followed by the feature columns."""
    customers = read_keyed(spark, data_dir, CUSTOMERS)
    return select_columns(customers.rows, [customers.key, *customers.features])


def csv_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the properties table as CSV and read it back."""
    properties = read_table(spark, data_dir, PROPERTIES)
    return get_output_folder(spark, output_dir, "properties_csv").store(
        properties, file_format="csv"
    )


def csv_sink(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the sales table as CSV, including duplicate rows, and read it back."""
    return get_output_folder(spark, output_dir, "sales_csv").store(
        read_table(spark, data_dir, SALES), file_format="csv"
    )


def latest_per_key(
    spark: SparkSession, data_dir: str, *, year: int = STUDY_YEAR
) -> DataFrame:
    """Return each parcel's latest sale of the year, keeping all same-day ties."""
    sales = nan_to_null(read_table(spark, data_dir, SALES))
    return joins.get_latest_per_key(
        sales, [PARCEL_ID], SALE_DATE, *get_year_bounds(year)
    )


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to properties, adding each parcel's city and assessed value."""
    sales, properties = read_tables(spark, data_dir, [SALES, PROPERTIES])
    return nan_to_null(
        joins.skew_join(
            sales,
            properties.select(PARCEL_ID, "regionidcity", "assessed_value"),
            [PARCEL_ID],
        )
    )


def lookup_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up descriptions for each parcel's seven codes. Missing or unmatched codes yield null."""
    sources = PropertySources.read(spark, data_dir)
    return joins.join_lookups(sources.properties, sources.code_tables).select(
        PARCEL_ID, *LOOKUP_TABLES.values()
    )


def align_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessed value, sale count and last sale date for parcels in both properties and sales."""
    return _join_values_with_sales(spark, data_dir, "inner").drop("on_roll")


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roll with the sales, keeping parcels that never sold and sales of unknown parcels."""
    return _join_values_with_sales(spark, data_dir, "full").fillna({"on_roll": False})


def _join_values_with_sales(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    sales, properties = read_tables(spark, data_dir, [SALES, PROPERTIES])
    assessed_values = properties.select(
        PARCEL_ID,
        F.lit(True).alias("on_roll"),
        number("assessed_value").alias("assessed_value"),
    )
    sales_summary = (
        drop_missing(sales, [PARCEL_ID])
        .groupBy(PARCEL_ID)
        .agg(F.count("*").alias("n_sales"), F.max(SALE_DATE).alias("last_sale_date"))
    )
    return joins.join_on_keys(assessed_values, sales_summary, [PARCEL_ID], how)


JOBS = [
    acquire_property_sales,
    cached_source,
    keyed_scan,
    csv_round_trip,
    csv_sink,
    latest_per_key,
    inner_join,
    lookup_joins,
    align_inner,
    align_outer,
]
