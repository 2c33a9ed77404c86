"""Single-step transformations of the source tables: projections, filters, null filling, recoding and sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import scalars
from tablewright.functions.scalars import number
from tablewright.operators import joins, missing, ordering, tables
from tablewright.operators.missing import nan_to_null
from tablewright.plans.cleaning import DELINQUENCY_LIMIT, NULL_FILL_VALUES, MAX_ZIP_CODE
from tablewright.plans.vocabulary import (
    COUNTIES,
    PARCEL_ID,
    SALE_DATE,
    SINGLE_FAMILY,
    UNKNOWN_QUALITY,
)
from tablewright.sources.catalog import (
    PRIMARY_KEYS,
    PROPERTIES,
    SALES,
    read_table,
    read_tables,
)
from tablewright.sources.versions import get_output_folder

CORE_COLUMNS = (
    "assessed_value",
    "finished_area",
    "lot_area",
    "bathroomcnt",
    "bedroomcnt",
    "build_year",
)
METADATA_COLUMNS = ("id", "rawcensustractandblock", "censustractandblock")


def select_columns(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Select the parcel ID and the given columns from the properties table, in order. No other columns are read."""
    return tables.select_columns(
        _load_properties(spark, data_dir), [PARCEL_ID, *columns]
    )


def drop_columns(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Drop the given columns from the properties table. Unknown column names raise an error."""
    return tables.drop_columns(_load_properties(spark, data_dir), columns)


def rename_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("parcel_id", "log_error", "sold_on"),
) -> DataFrame:
    """Rename the columns of the sales table by position."""
    return tables.rename_columns(nan_to_null(read_table(spark, data_dir, SALES)), names)


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the parcel ID and the string columns of the properties table."""
    properties = read_table(spark, data_dir, PROPERTIES)
    return tables.select_columns(
        properties, [PARCEL_ID, *tables.get_categorical_columns(properties)]
    )


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the properties table."""
    properties = _load_properties(spark, data_dir)
    return tables.select_columns(properties, tables.get_numeric_columns(properties))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bathroom count and tax amount to integers, the city ID to a string and the pool flag to 0/1."""
    types = {
        "bathroomcnt": "bigint",
        "taxamount": "bigint",
        "regionidcity": "string",
        "has_pool": "int",
    }
    properties = read_table(spark, data_dir, PROPERTIES).withColumn(
        "has_pool", number("poolcnt") > 0
    )
    return tables.cast_columns(properties, types).select(PARCEL_ID, *types)


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parcels with at least one bathroom and bedroom whose ZIP code and delinquency year are in range or null."""
    filter_columns = ["bathroomcnt", "bedroomcnt", "regionidzip", "taxdelinquencyyear"]
    properties = missing.drop_missing(
        read_table(spark, data_dir, PROPERTIES), ["bathroomcnt", "bedroomcnt"]
    )
    is_out_of_range = (number("regionidzip") > MAX_ZIP_CODE) | (
        number("taxdelinquencyyear") >= DELINQUENCY_LIMIT
    )
    filtered_df = properties.where("bathroomcnt >= 1 AND bedroomcnt >= 1")
    return nan_to_null(
        filtered_df.where(~is_out_of_range.eqNullSafe(True)).select(
            PARCEL_ID, *filter_columns
        )
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parcels with missing coordinates or core attributes. Only building quality may be null."""
    columns = [
        PARCEL_ID,
        "latitude",
        "longitude",
        *CORE_COLUMNS,
        "buildingqualitytypeid",
    ]
    properties = read_table(spark, data_dir, PROPERTIES).select(columns)
    return nan_to_null(
        missing.drop_missing(properties, exempt=["buildingqualitytypeid"])
    )


def filter_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep single-family parcels with at most one unit, defaulting a missing unit count to one."""
    properties, land_uses = read_tables(
        spark, data_dir, [PROPERTIES, "propertylandusetype"]
    )
    single_family = land_uses.where(F.col("propertylandusedesc") == SINGLE_FAMILY)
    homes = properties.join(single_family, "propertylandusetypeid", "left_semi").select(
        PARCEL_ID, "unitcnt"
    )
    return missing.filter_with_default(homes, "unitcnt", 1.0, lambda units: units <= 1)


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with constants in columns where a missing value has a known meaning, such as no pool."""
    lookup_names = ["airconditioningtype", "heatingorsystemtype"]
    properties, *lookup_dfs = read_tables(spark, data_dir, [PROPERTIES, *lookup_names])
    joined_df = joins.join_lookups(
        properties,
        {PRIMARY_KEYS[name]: df for name, df in zip(lookup_names, lookup_dfs)},
    )
    fill_values = NULL_FILL_VALUES | {"buildingqualitytypeid": UNKNOWN_QUALITY}
    return missing.fill_constants(joined_df, fill_values).select(
        PARCEL_ID, *fill_values
    )


def drop_sparse(
    spark: SparkSession,
    data_dir: str,
    *,
    column_share: float = 0.6,
    row_share: float = 0.75,
) -> DataFrame:
    """Drop sparse columns, then sparse rows, from the properties table. Dropped columns are returned as all null."""
    properties = read_table(spark, data_dir, PROPERTIES)
    dense_df = missing.drop_sparse(
        properties, column_share, row_share, keys=[PARCEL_ID]
    )
    return tables.conform_to_schema(nan_to_null(dense_df), properties.schema)


def prune_table(
    spark: SparkSession,
    data_dir: str,
    *,
    unwanted: Sequence[str] = METADATA_COLUMNS,
    column_share: float = 0.5,
    row_share: float = 0.75,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop the ``unwanted`` columns, sparse columns and sparse rows from the properties table.

    Only the remaining columns are written. The returned DataFrame includes sparse columns as all null,
    so that its schema does not depend on the data.
    """
    properties = read_table(spark, data_dir, PROPERTIES)
    pruned_df = nan_to_null(
        missing.prune_columns_and_rows(
            properties, unwanted, column_share, row_share, keys=[PARCEL_ID]
        )
    )
    stored_df = get_output_folder(spark, output_dir, "pruned_properties").store(
        pruned_df
    )
    return tables.conform_to_schema(
        stored_df, tables.drop_columns(properties, unwanted).schema
    )


def recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each parcel's FIPS code to a county name, or null if the code is missing or unknown."""
    return _load_properties(spark, data_dir).select(
        PARCEL_ID, "fips", scalars.recode("fips", COUNTIES).alias("county")
    )


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each sale's date string."""
    sales = read_table(spark, data_dir, SALES)
    return sales.select(
        PARCEL_ID, SALE_DATE, scalars.extract_month(SALE_DATE).alias("month_sold")
    )


def split_half_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each parcel's bathroom count into full bathrooms and a half-bath flag."""
    return read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_ID,
        scalars.whole_units("bathroomcnt").alias("bathrooms"),
        scalars.has_half_unit("bathroomcnt").alias("has_halfbath"),
    )


def column_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each parcel's coordinates in degrees, unbuilt area and lot side length (assuming a square lot)."""
    lot_area = number("lot_area")
    return read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_ID,
        scalars.in_degrees("latitude").alias("lat"),
        scalars.in_degrees("longitude").alias("long"),
        (lot_area - number("finished_area")).alias("unbuilt_area"),
        F.when(lot_area >= 0, F.sqrt(lot_area)).alias("lot_side"),
    )


def is_blank(
    spark: SparkSession, data_dir: str, *, column: str = "propertyzoningdesc"
) -> DataFrame:
    """Flag parcels where ``column`` contains only whitespace."""
    return read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_ID, scalars.is_blank(column).alias("is_blank")
    )


def sort_rows(
    spark: SparkSession, data_dir: str, *, column: str = "assessed_value"
) -> DataFrame:
    """Sort all parcels by ``column`` in descending order with nulls last, and add row numbers."""
    df = _load_properties(spark, data_dir).select(PARCEL_ID, column)
    return ordering.add_row_numbers(
        ordering.sort_rows(df, [column], descending=True, keys=[PARCEL_ID])
    )


def head_rows(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the properties table, ordered by parcel ID."""
    return ordering.head_rows(_load_properties(spark, data_dir), [PARCEL_ID], n)


def _load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, PROPERTIES))


JOBS = [
    select_columns,
    drop_columns,
    rename_columns,
    categorical_columns,
    numeric_columns,
    cast_columns,
    filter_rows,
    drop_null_rows,
    filter_with_default,
    fill_constants,
    drop_sparse,
    prune_table,
    recode,
    extract_month,
    split_half_units,
    column_arithmetic,
    is_blank,
    sort_rows,
    head_rows,
]
