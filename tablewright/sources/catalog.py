"""Source table schemas, primary keys and readers that validate files against the declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.scalars import column
from tablewright.session import run_concurrently
from tablewright.sources.files import join_path

# Maps each lookup table to its description column. The primary key is the table name followed by "id".
LOOKUP_TABLES = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}

PROPERTIES = "properties_2017"
SALES = "predictions_2017"
CUSTOMERS = "mall_customers"
FLOWERS = "flowers"
POINTS = "xy_points"

SCHEMAS = {
    PROPERTIES: """
        parcelid bigint, id bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint,
        bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint, buildingqualitytypeid double,
        calculatedbathnbr double, finished_area double, finishedsquarefeet12 double, fips double,
        fullbathcnt double, garagecarcnt double, garagetotalsqft double, hashottuborspa double,
        heatingorsystemtypeid bigint, latitude double, longitude double, lot_area double, poolcnt double,
        propertycountylandusecode string, propertylandusetypeid bigint, propertyzoningdesc string,
        rawcensustractandblock double, regionidcity bigint, regionidcounty double, regionidzip double,
        roomcnt double, storytypeid bigint, typeconstructiontypeid bigint, unitcnt double,
        build_year double, structuretaxvaluedollarcnt double, assessed_value double, assessmentyear double,
        landtaxvaluedollarcnt double, taxamount double, taxdelinquencyflag string,
        taxdelinquencyyear double, censustractandblock double
    """,
    SALES: "parcelid bigint, logerror double, transactiondate string",
    CUSTOMERS: "customer_id bigint, gender string, age bigint, annual_income bigint, spending_score bigint",
    FLOWERS: """
        flower_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double,
        species string
    """,
    POINTS: "point_id bigint, x double, y double",
    **{
        table: f"{table}id bigint, {description} string"
        for table, description in LOOKUP_TABLES.items()
    },
}

PRIMARY_KEYS = {
    PROPERTIES: "parcelid",
    CUSTOMERS: "customer_id",
    FLOWERS: "flower_id",
    POINTS: "point_id",
    **{table: f"{table}id" for table in LOOKUP_TABLES},
}


@dataclass(frozen=True)
class KeyedTable:
    """A DataFrame and its primary key column, which is excluded from the features."""

    rows: DataFrame
    key: str

    @property
    def features(self) -> list[str]:
        """All column names except the primary key."""
        return [name for name in self.rows.columns if name != self.key]

    def lookup(self, key_value: Any) -> DataFrame:
        """Return the row with the given primary key. The filter is pushed down to the scan."""
        return self.rows.where(column(self.key) == key_value)


def get_key_columns(table: str) -> list[str]:
    """Return the table's primary key as a list, or an empty list if it has none."""
    return [PRIMARY_KEYS[table]] if table in PRIMARY_KEYS else []


def get_declared_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to declared type for a source table."""
    return dict(field.split() for field in SCHEMAS[table].split(","))


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data for ``table`` and cast its columns to the declared types.

    The file schema is validated rather than overridden, because passing a schema to the Parquet
    reader would silently fill missing columns with nulls.
    """
    df = spark.read.parquet(str(path))
    expected = get_declared_types(table)
    actual = dict(df.dtypes)
    missing_columns = [name for name in expected if name not in actual]
    if missing_columns:
        raise ValueError(f"table {table} lacks the columns {missing_columns}")
    casts = {
        name: column(name).cast(dtype)
        for name, dtype in expected.items()
        if actual[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table>.parquet``."""
    return read_parquet(spark, join_path(data_dir, f"{table}.parquet"), table)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, table) for table in tables]
    )


def read_keyed(spark: SparkSession, data_dir: str, table: str) -> KeyedTable:
    """Read a source table as a ``KeyedTable`` with its declared primary key."""
    return KeyedTable(read_table(spark, data_dir, table), PRIMARY_KEYS[table])
