"""Outlier detection and handling for the properties and customers tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import recode
from tablewright.operators import histograms, profiling
from tablewright.operators.missing import drop_sparse, nan_to_null
from tablewright.operators.outliers import (
    CAPPED_SUFFIX,
    TUKEY_MULTIPLIER,
    IqrBounds,
    describe_upper_excess,
    fit_iqr_bounds,
)
from tablewright.operators.tables import (
    conform_to_schema,
    get_numeric_columns,
    select_columns,
)
from tablewright.plans.vocabulary import PARCEL_ID
from tablewright.session import run_concurrently
from tablewright.sources.catalog import (
    CUSTOMERS,
    PROPERTIES,
    KeyedTable,
    read_keyed,
    read_table,
)
from tablewright.sources.versions import get_output_folder

log = logging.getLogger(__name__)

SIZE_AND_VALUE_COLUMNS = (
    "bathroomcnt",
    "bedroomcnt",
    "finished_area",
    "lot_area",
    "assessed_value",
)
INCOME_COLUMN = "annual_income"


def iqr_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = SIZE_AND_VALUE_COLUMNS,
    multiplier: float = TUKEY_MULTIPLIER,
) -> DataFrame:
    """Compute exact quartiles and IQR outlier bounds for the property size and value columns."""
    return (
        fit_iqr_bounds(read_table(spark, data_dir, PROPERTIES), columns, multiplier)
        .table(spark)
        .drop("n")
    )


def iqr_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = SIZE_AND_VALUE_COLUMNS,
    multiplier: float = TUKEY_MULTIPLIER,
) -> DataFrame:
    """Drop parcels with an outlier in any of the columns. Missing values do not count as outliers."""
    parcels = nan_to_null(
        select_columns(read_table(spark, data_dir, PROPERTIES), [PARCEL_ID, *columns])
    )
    bounds = fit_iqr_bounds(parcels, columns, multiplier)
    n_before, n_after = parcels.agg(
        F.count("*"), F.count_if(~bounds.is_outlier())
    ).first()
    log.info("outlier removal: %d rows before, %d after", n_before, n_after)
    return bounds.drop_outliers(parcels)


def approx_iqr_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = SIZE_AND_VALUE_COLUMNS,
    multiplier: float = TUKEY_MULTIPLIER,
    rank_error: float = 0.001,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the properties without outliers, using single-scan approximate quartiles, and report the bounds."""
    properties = read_table(spark, data_dir, PROPERTIES)
    bounds = fit_iqr_bounds(properties, columns, multiplier, rank_error=rank_error)
    counts = properties.agg(
        F.count_if(~bounds.is_outlier()),
        *[F.count_if(bounds.is_outlier(name)) for name in columns],
    )
    output_folder = get_output_folder(spark, output_dir, "kept_parcels")
    (rows_kept, *outlier_counts), _ = run_concurrently(
        spark,
        [
            counts.first,
            lambda: output_folder.write(properties.where(~bounds.is_outlier())),
        ],
    )
    return bounds.table(spark).withColumns(
        {
            "n_outside": recode("column_name", dict(zip(columns, outlier_counts))).cast(
                "bigint"
            ),
            "rows_kept": F.lit(rows_kept).cast("bigint"),
        }
    )


def outlier_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = SIZE_AND_VALUE_COLUMNS,
    multiplier: float = TUKEY_MULTIPLIER,
) -> DataFrame:
    """List the values in the properties table that fall outside the IQR bounds, for review."""
    properties = read_table(spark, data_dir, PROPERTIES)
    return fit_iqr_bounds(properties, columns, multiplier).list_outliers(
        properties, [PARCEL_ID]
    )


def iqr_filter_strict(
    spark: SparkSession, data_dir: str, *, multiplier: float = TUKEY_MULTIPLIER
) -> DataFrame:
    """Return the customers whose income is strictly within the IQR bounds."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return fit_iqr_bounds(customers, [INCOME_COLUMN], multiplier).keep_strictly_inside(
        customers
    )


def upper_excess(
    spark: SparkSession, data_dir: str, *, multiplier: float = TUKEY_MULTIPLIER
) -> DataFrame:
    """Compute the amount by which each customer's income exceeds the upper IQR bound."""
    incomes, bounds = _load_incomes_with_bounds(spark, data_dir, multiplier)
    return bounds.add_upper_excess(incomes)


def upper_excess_columns(
    spark: SparkSession, data_dir: str, *, multiplier: float = TUKEY_MULTIPLIER
) -> DataFrame:
    """Return the customers with each numeric attribute's excess over its upper IQR bound."""
    customers = read_keyed(spark, data_dir, CUSTOMERS)
    numeric_columns = get_numeric_columns(customers.rows, [customers.key])
    return fit_iqr_bounds(customers.rows, numeric_columns, multiplier).add_upper_excess(
        customers.rows
    )


def upper_excess_summary(
    spark: SparkSession, data_dir: str, *, multiplier: float = TUKEY_MULTIPLIER
) -> DataFrame:
    """Report how many values exceed the upper IQR bound, and by how much, per numeric customer attribute."""
    return describe_upper_excess(
        upper_excess_columns(spark, data_dir, multiplier=multiplier)
    )


def cap_upper(
    spark: SparkSession, data_dir: str, *, multiplier: float = TUKEY_MULTIPLIER
) -> DataFrame:
    """Return each customer's income before and after capping at the upper IQR bound."""
    incomes, bounds = _load_incomes_with_bounds(spark, data_dir, multiplier)
    return bounds.add_capped(incomes)


def capping_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    multiplier: float = TUKEY_MULTIPLIER,
    bins: int = 20,
) -> DataFrame:
    """Compute histograms of income before and after capping."""
    capped = cap_upper(spark, data_dir, multiplier=multiplier)
    counts = histograms.histogram(
        capped, [INCOME_COLUMN, INCOME_COLUMN + CAPPED_SUFFIX], bins
    )
    return counts.selectExpr(
        "column_name", "int(bin) AS bin", "lo", "hi", "frequency AS n"
    )


def wrangle_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    column_share: float = 0.75,
    row_share: float = 0.75,
    customer_id: int | None = None,
) -> DataFrame:
    """Prepare the customers: log null counts, drop sparse columns and rows, score upper outliers and cap income.

    Dropped columns remain in the schema as all null. Pass ``customer_id`` to look up one prepared customer.
    """
    customers = read_keyed(spark, data_dir, CUSTOMERS)
    for name, null_count, percent in profiling.column_nulls(
        customers.rows.select(customers.features)
    ).collect():
        log.info("%s: %d rows missing (%.2f%%)", name, null_count, percent or 0)
    pruned_df = conform_to_schema(
        drop_sparse(customers.rows, column_share, row_share, keys=[customers.key]),
        customers.rows.schema,
    )
    bounds = fit_iqr_bounds(pruned_df, get_numeric_columns(pruned_df, [customers.key]))
    prepared = KeyedTable(
        bounds.add_capped(bounds.add_upper_excess(pruned_df), INCOME_COLUMN),
        customers.key,
    )
    return prepared.rows if customer_id is None else prepared.lookup(customer_id)


def _load_incomes_with_bounds(
    spark: SparkSession, data_dir: str, multiplier: float
) -> tuple[DataFrame, IqrBounds]:
    incomes = read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", INCOME_COLUMN
    )
    return incomes, fit_iqr_bounds(incomes, [INCOME_COLUMN], multiplier)


JOBS = [
    iqr_bounds,
    iqr_filter,
    approx_iqr_filter,
    outlier_rows,
    iqr_filter_strict,
    upper_excess,
    upper_excess_columns,
    upper_excess_summary,
    cap_upper,
    capping_effect,
    wrangle_customers,
]
