"""Read and write CSV with a header, in the RFC 4180 dialect used by spreadsheets and databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions import sql_text
from tablewright.functions.sql_text import quote_identifier

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This option defaults to NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A multiline CSV file is not splittable and is read by a single task, so keep output files small.
ROWS_PER_FILE = 500_000
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = (
    r"\A[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|Infinity)\z"
)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder. Nulls, NaNs and empty strings become empty fields."""
    exprs = {field.name: sql_text.nan_as_null(field) for field in df.schema}
    empty_value = ""
    if len(exprs) == 1:
        # Readers skip blank lines, so write missing values as quoted empty strings in single-column output.
        exprs, empty_value = {
            name: f"coalesce(string({expr}), '')" for name, expr in exprs.items()
        }, '""'
    csv_df = df.selectExpr(
        *[f"{expr} AS {quote_identifier(name)}" for name, expr in exprs.items()]
    )
    csv_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        str(folder), emptyValue=empty_value, lineSep="\n"
    )


def read_written_csv(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, preserving line breaks within fields."""
    return _build_reader(spark).schema(schema).csv(folders, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    hints: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or folder with LF or CRLF line endings, failing on malformed rows or a header mismatch.

    Without a schema, column names come from the header and types are inferred in one full scan.
    ``hints`` supplies types that cannot be inferred: the type of an all-null column, or string for
    a text column whose values all look numeric.
    """
    if schema is not None:
        return _build_reader(spark).schema(schema).csv(str(path))
    raw_df = _build_reader(spark).csv(str(path))
    dtypes = infer_types(raw_df, hints or {})
    return raw_df.selectExpr(
        *[
            f"CAST({quote_identifier(name)} AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in dtypes.items()
        ]
    )


def infer_types(raw_df: DataFrame, hints: Mapping[str, str]) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) for each string column.

    All-null columns use their hint, defaulting to string. A string hint always overrides inference.
    """
    dtypes = ["bigint", "double", "string"]
    type_ranks = raw_df.selectExpr(
        *[
            f"""max(CASE WHEN {name} RLIKE r'{INTEGER_PATTERN}' AND try_cast({name} AS BIGINT) IS NOT NULL THEN 0
                         WHEN {name} RLIKE r'{DECIMAL_PATTERN}' THEN 1
                         WHEN {name} IS NOT NULL THEN 2 END)"""
            for name in sql_text.quote_identifiers(raw_df.columns)
        ]
    ).first()
    return {
        name: (
            hints.get(name, "string")
            if rank is None or hints.get(name) == "string"
            else dtypes[rank]
        )
        for name, rank in zip(raw_df.columns, type_ranks)
    }


def _build_reader(spark: SparkSession):
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
