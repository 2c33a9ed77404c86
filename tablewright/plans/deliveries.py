"""Incrementally upsert delivered batches of sales into the latest-sales table."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.joins import filter_time_range, skew_join
from tablewright.operators.missing import nan_to_null
from tablewright.operators.upserts import LatestRowsTable
from tablewright.plans.acquisition import get_year_bounds
from tablewright.plans.vocabulary import PARCEL_ID, SALE_DATE, STUDY_YEAR
from tablewright.sources.catalog import PROPERTIES, SALES, read_parquet, read_table
from tablewright.sources.versions import get_output_folder
from tablewright.sources.workspace import checkpoint


def get_sales_table(spark: SparkSession, output_dir: str | None) -> LatestRowsTable:
    """Return the table that stores each parcel's latest sales."""
    return LatestRowsTable(
        get_output_folder(spark, output_dir, "latest_sales"), [PARCEL_ID], SALE_DATE
    )


def upsert_delivery(
    table: LatestRowsTable,
    delivery: DataFrame,
    properties: DataFrame,
    year: int = STUDY_YEAR,
) -> None:
    """Upsert sales for known parcels, reading the batch once. Idempotent and safe for out-of-order batches."""
    parcel_attributes = nan_to_null(
        properties.select(PARCEL_ID, "assessed_value", "regionidcity")
    )
    sales = checkpoint(
        filter_time_range(nan_to_null(delivery), SALE_DATE, *get_year_bounds(year))
    )
    table.upsert(skew_join(sales, parcel_attributes, [PARCEL_ID]))


def merge_new_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str,
    output_dir: str,
    year: int = STUDY_YEAR
) -> DataFrame:
    """Merge the sales at the Parquet path ``delivery`` into the latest-sales table."""
    table = get_sales_table(spark, output_dir)
    upsert_delivery(
        table,
        read_parquet(spark, delivery, SALES),
        read_table(spark, data_dir, PROPERTIES),
        year,
    )
    return table.read()


JOBS = [merge_new_sales]
