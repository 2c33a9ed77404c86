"""Clean the raw sales extract into the modelling table of single-family homes."""

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import (
    extract_month,
    has_half_unit,
    in_degrees,
    indicator,
    number,
    recode,
    whole_units,
)
from tablewright.functions.sql_text import quote_identifiers
from tablewright.operators.missing import (
    ValidityBitmask,
    fill_constants,
    fit_imputer,
    get_required_count,
)
from tablewright.operators.outliers import Fence, IqrBounds, fit_iqr_bounds
from tablewright.operators.profiling import count_row_occurrences
from tablewright.operators.sampling import (
    DEFAULT_SEED,
    SPLIT_COLUMN,
    TRAIN,
    filter_split,
    split_rows,
)
from tablewright.operators.tables import (
    lookup_name,
    get_columns_except,
    require_columns,
)
from tablewright.plans.acquisition import (
    PropertySources,
    acquire_property_sales,
    get_latest_sales,
    get_year_bounds,
)
from tablewright.plans.vocabulary import (
    COUNTIES,
    PARCEL_ID,
    SALE_DATE,
    SALE_KEY,
    SINGLE_FAMILY,
    STUDY_YEAR,
    UNKNOWN_QUALITY,
)
from tablewright.session import run_concurrently
from tablewright.sources.versions import get_output_folder
from tablewright.sources.workspace import checkpoint, make_temp_path

log = logging.getLogger(__name__)

# Fill values for columns where a missing value has a known meaning.
NULL_FILL_VALUES = {
    "taxdelinquencyyear": 0.0,
    "poolcnt": 0.0,
    "hashottuborspa": 0.0,
    "airconditioningdesc": "None",
    "heatingorsystemdesc": "Other",
}
# Maps cooling types to model categories. Homes with any other type are dropped.
COOLING_TYPES = {"None": "None", "Central": "Central", "Yes": "Yes", "Wall Unit": "Yes"}
# Minimum non-missing fraction for a column (across homes) or a row (across dense columns) to count as dense.
MIN_COLUMN_COMPLETENESS = 0.6
MIN_ROW_COMPLETENESS = 0.75
MAX_ZIP_CODE = 99999
DELINQUENCY_LIMIT = 20
OUTLIER_COLUMNS = [
    "bathrooms",
    "bedrooms",
    "square_feet",
    "lot_size_sqft",
    "property_value",
]

# Maps each modelling table column to its source column in the extract and the transform to apply.
HOME_COLUMNS = {
    PARCEL_ID: (PARCEL_ID, F.col),
    "property_value": ("assessed_value", whole_units),
    "logerror": ("logerror", F.col),
    "square_feet": ("finished_area", whole_units),
    "lot_size_sqft": ("lot_area", whole_units),
    "bathrooms": ("bathroomcnt", whole_units),
    "has_halfbath": ("bathroomcnt", has_half_unit),
    "bedrooms": ("bedroomcnt", whole_units),
    "rooms": ("roomcnt", whole_units),
    "has_hottub": ("hashottuborspa", whole_units),
    "has_pool": ("poolcnt", whole_units),
    "ac_type": ("airconditioningdesc", F.col),
    "heating_type": ("heatingorsystemdesc", F.col),
    "month_sold": ("month_sold", F.col),
    "year_built": ("build_year", whole_units),
    "years_tax_delinquent": ("taxdelinquencyyear", whole_units),
    "bldg_quality_score": (
        "buildingqualitytypeid",
        lambda name: F.coalesce(number(name), F.lit(UNKNOWN_QUALITY)),
    ),
    "lat": ("latitude", in_degrees),
    "long": ("longitude", in_degrees),
    "county": ("fips", lambda name: recode(name, COUNTIES)),
    "city_id": ("regionidcity", F.col),
    "zip_code": ("regionidzip", whole_units),
}
SOURCE_COLUMNS = list(dict.fromkeys(source for source, _ in HOME_COLUMNS.values()))
# Extract columns whose values are needed for cleaning. The others are only checked for missing values.
REQUIRED_COLUMNS = [
    SALE_DATE,
    "propertylandusedesc",
    *(name for name in SOURCE_COLUMNS if name != "month_sold"),
]


class RepeatedRowsError(ValueError):
    """Raised when the extract contains exact duplicate rows."""


@dataclass(frozen=True)
class LearnedRules:
    """Cleaning parameters fitted on the data: the dense columns and the outlier bounds."""

    dense_columns: list[str]
    fences: IqrBounds

    @classmethod
    def from_dict(cls, data: dict) -> "LearnedRules":
        """Deserialize the rules from the output of ``dataclasses.asdict``."""
        bounds = {
            name: Fence(**fields)
            for name, fields in data["fences"]["by_column"].items()
        }
        return cls(data["dense_columns"], IqrBounds(bounds))


@dataclass(frozen=True)
class CleaningResult:
    """The extract's deduplicated, transformed rows and the ordered validation rules they must pass."""

    rows: DataFrame
    rules: dict[str, Column]
    learned: LearnedRules

    def table(self) -> DataFrame:
        """Return the modelling table of rows that pass every rule."""
        return self.rows.where(reduce(and_, self.rules.values())).selectExpr(
            *HOME_COLUMNS, *build_county_flags()
        )

    def judged(self) -> DataFrame:
        """Return all rows in the modelling schema, with each row's first failed rule as ``failed_rule``."""
        failures = [
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in self.rules.items()
        ]
        return self.rows.select(
            *HOME_COLUMNS,
            *build_county_flags(),
            F.coalesce(*failures).alias("failed_rule"),
        )

    def funnel(self) -> DataFrame:
        """Count the rows remaining and removed at each stage in a single aggregation."""
        pass_counts = [
            F.count_if(condition) for condition in accumulate(self.rules.values(), and_)
        ]
        counts = F.array(
            F.coalesce(F.sum("copies"), F.lit(0)), F.count("*"), *pass_counts
        )
        stages = self.rows.agg(counts.alias("counts")).selectExpr(
            "counts", "posexplode(counts) AS (position, rows_left)"
        )
        return stages.select(
            F.expr("position + 1 AS step"),
            lookup_name(["acquired", "distinct", *self.rules]).alias("stage"),
            "rows_left",
            F.expr("counts[greatest(position - 1, 0)] - rows_left AS rows_removed"),
        )


def build_county_flags() -> dict[str, Column]:
    """One-hot encode ``fips``, dropping the first county. The output columns do not depend on the data."""
    return {
        f"county_{name.lower()}": indicator("fips", code)
        for code, name in list(COUNTIES.items())[1:]
    }


def clean_extract(extract: DataFrame, *, strict: bool = False) -> CleaningResult:
    """Validate and clean an extract. With ``strict``, duplicate rows raise ``RepeatedRowsError``.

    Unused columns are reduced to a hash before the deduplication shuffle.
    """
    require_columns(extract, REQUIRED_COLUMNS)
    bitmask = ValidityBitmask([*extract.columns, "month_sold"])
    digest = F.xxhash64(
        PARCEL_ID, *quote_identifiers(get_columns_except(extract, REQUIRED_COLUMNS))
    )
    return _deduplicate_and_clean(
        count_row_occurrences(
            _pack_unused_columns(extract.withColumn("digest", digest), bitmask)
        ),
        bitmask,
        strict,
    )


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    refresh: bool = False,
    *,
    strict: bool = False,
) -> CleaningResult:
    """Load and clean the sales, using the cache if ``cache_dir`` is given and the source tables otherwise.

    A cached extract is reused regardless of the contents of ``data_dir``, unless ``refresh`` is set.
    """
    if cache_dir is None:
        return clean_period(
            PropertySources.read(spark, data_dir),
            get_year_bounds(STUDY_YEAR),
            strict=strict,
        )
    return clean_extract(
        acquire_property_sales(spark, data_dir, cache_dir=cache_dir, refresh=refresh),
        strict=strict,
    )


def clean_period(
    sources: PropertySources,
    period: tuple[str, str],
    learned: LearnedRules | None = None,
    *,
    strict: bool = False,
) -> CleaningResult:
    """Clean a period's latest sales without building the wide extract. Pass ``learned`` to skip fitting.

    Parcel IDs and lookup codes are unique keys, so duplicates can be counted on the sales alone, and
    unused property columns are pruned before the join.
    """
    parcels = sources.described_parcels()
    bitmask = ValidityBitmask(
        [
            *get_columns_except(sources.sales, [PARCEL_ID]),
            *parcels.columns,
            "month_sold",
        ]
    )
    sales = get_latest_sales(
        _pack_unused_columns(parcels, bitmask), sources.sales, period, merge_copies=True
    )
    return _deduplicate_and_clean(sales, bitmask, strict, learned)


def split_and_impute(homes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split the modelling table 60/20/20 and impute unknown building quality with the training mean."""
    split_df = split_rows(homes, SALE_KEY, seed)
    return fit_imputer(
        filter_split(split_df, TRAIN), {"bldg_quality_score": UNKNOWN_QUALITY}
    ).transform(split_df)


def clean_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    refresh: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build the modelling table of single-family home sales: fill nulls, filter, rename and drop outliers.

    The extract is cached, so a restart with the same ``cache_dir`` skips the source joins.
    Duplicate rows are reported and deduplicated; with ``strict`` they fail the job.
    """
    result = clean_sales(
        spark,
        data_dir,
        cache_dir or make_temp_path(spark, "extract_cache"),
        refresh,
        strict=strict,
    )
    *_, before, after = result.funnel().collect()
    log.info(
        "outlier removal: %d rows before, %d after", before.rows_left, after.rows_left
    )
    return result.table()


def cleaning_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Report how many sales each cleaning rule removes."""
    return clean_sales(spark, data_dir, cache_dir, refresh).funnel()


def prepare_for_modeling(
    spark: SparkSession,
    data_dir: str,
    *,
    cache_dir: str | None = None,
    refresh: bool = False,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Clean, split and impute the sales, then write them partitioned by split (train, validate, test)."""
    prepared = split_and_impute(
        clean_sales(spark, data_dir, cache_dir, refresh, strict=strict).table(), seed
    )
    return get_output_folder(spark, output_dir, "prepared_homes").store(
        prepared, partition_by=[SPLIT_COLUMN]
    )


def _pack_unused_columns(df: DataFrame, bitmask: ValidityBitmask) -> DataFrame:
    """Replace each unused extract column with one bit in the validity bitmask."""
    unused_columns = [
        name
        for name in get_columns_except(df, REQUIRED_COLUMNS)
        if name in bitmask.columns
    ]
    return bitmask.record(df, unused_columns).drop(*unused_columns)


def _deduplicate_and_clean(
    sales: DataFrame,
    bitmask: ValidityBitmask,
    strict: bool,
    learned: LearnedRules | None = None,
) -> CleaningResult:
    """Transform and checkpoint the distinct sales, then fit the data-dependent rules unless provided."""
    rows = checkpoint(_apply_row_transforms(sales, bitmask))
    has_coordinates = F.expr(bitmask.all_filled(["latitude", "longitude"]))
    is_single_family = F.col("is_single_family")

    def get_dense_columns() -> list[str]:
        if learned:
            return learned.dense_columns
        n_homes, non_null_counts = bitmask.tally(
            rows.where(has_coordinates & is_single_family)
        )
        return [
            name
            for name, count in non_null_counts.items()
            if count >= get_required_count(MIN_COLUMN_COMPLETENESS, n_homes)
        ]

    dense_columns, _ = run_concurrently(
        rows.sparkSession, [get_dense_columns, lambda: _check_duplicates(rows, strict)]
    )
    rules = {
        "located": has_coordinates,
        "single_family": is_single_family,
        "dense": F.expr(bitmask.count_filled(dense_columns))
        >= get_required_count(MIN_ROW_COMPLETENESS, len(dense_columns)),
        "complete": F.expr(
            bitmask.all_filled(
                [name for name in SOURCE_COLUMNS if name != "buildingqualitytypeid"]
            )
        ),
        "rooms": F.col("has_rooms"),
        "plausible": F.col("is_plausible"),
    }
    bounds = (
        learned.fences
        if learned
        else fit_iqr_bounds(rows.where(reduce(and_, rules.values())), OUTLIER_COLUMNS)
    )
    return CleaningResult(
        rows,
        rules | {"within_fences": ~bounds.is_outlier()},
        LearnedRules(dense_columns, bounds),
    )


def _apply_row_transforms(sales: DataFrame, bitmask: ValidityBitmask) -> DataFrame:
    """Compute the modelling columns, validity bits and row-level validation flags for each row.

    The generated code is one method of nearly 8000 bytes. Above that limit the JVM skips JIT compilation,
    which triples the cost, so add further derived columns in ``CleaningResult.table``.
    """
    filled = fill_constants(sales, NULL_FILL_VALUES).withColumns(
        {
            "airconditioningdesc": recode("airconditioningdesc", COOLING_TYPES),
            "month_sold": extract_month(SALE_DATE),
        }
    )
    columns = {
        **{
            name: transform(source)
            for name, (source, transform) in HOME_COLUMNS.items()
        },
        **build_county_flags(),
        "is_single_family": F.col("propertylandusedesc") == SINGLE_FAMILY,
        "has_rooms": F.expr("bathroomcnt >= 1 AND bedroomcnt >= 1"),
        "is_plausible": F.expr(
            f"regionidzip <= {MAX_ZIP_CODE} AND taxdelinquencyyear < {DELINQUENCY_LIMIT}"
        ),
        **{name: F.col(name) for name in ["copies", *bitmask.words]},
    }
    return (
        bitmask.record(filled, [*REQUIRED_COLUMNS, "month_sold"])
        .select(*columns.values())
        .toDF(*columns)
    )


def _check_duplicates(rows: DataFrame, strict: bool) -> None:
    n_duplicates = rows.selectExpr("coalesce(sum(copies - 1), 0)").first()[0]
    message = f"{n_duplicates} rows of the extract repeat another row in full"
    if n_duplicates and strict:
        raise RepeatedRowsError(message)
    log.info(message)


JOBS = [clean_properties, cleaning_funnel, prepare_for_modeling]
