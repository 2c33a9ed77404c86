"""Helpers for selecting, renaming, casting and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tablewright.functions import sql_text
from tablewright.functions.scalars import column
from tablewright.functions.sql_text import quote_identifier, quote_identifiers


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any name is not a column of ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"unknown columns: {missing_columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns in the given order, raising on unknown names."""
    require_columns(df, names)
    return df.selectExpr(*quote_identifiers(names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises on unknown names."""
    require_columns(df, names)
    return df.drop(*names) if names else df


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or a subset using a mapping from old to new names."""
    if isinstance(names, Mapping):
        require_columns(df, names)
        names = [names.get(name, name) for name in df.columns]
    if len(names) != len(df.columns):
        raise ValueError(f"got {len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def move_to_front(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns to the front, preserving the order of the rest."""
    return select_columns(df, [*names, *get_columns_except(df, names)])


def get_columns_except(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return all column names not in ``exclude``."""
    return [name for name in df.columns if name not in exclude]


def get_categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        name
        for name in get_columns_except(df, exclude)
        if isinstance(df.schema[name].dataType, StringType)
    ]


def get_numeric_columns(
    df: DataFrame, exclude: Sequence[str] = (), *, strict: bool = True
) -> list[str]:
    """Return the numeric column names. ``strict=False`` includes all non-string types, such as booleans and dates."""
    names = get_columns_except(df, [*exclude, *get_categorical_columns(df)])
    return [
        name
        for name in names
        if not strict or isinstance(df.schema[name].dataType, NumericType)
    ]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Integer casts truncate towards zero, and NaN becomes null."""
    require_columns(df, types)
    is_present = {name: F.expr(sql_text.is_present(df.schema[name])) for name in types}
    return df.withColumns(
        {
            name: F.when(is_present[name], column(name).cast(dtype))
            for name, dtype in types.items()
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, filling missing columns with typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            (
                quote_identifier(field.name)
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            )
            for field in schema
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str | None],
    id_columns: Sequence[str] = (),
    *,
    keep_gaps: bool = False,
) -> DataFrame:
    """Unpivot to rows of ``id_columns``, ``position`` (the index in ``columns``) and a DOUBLE ``value``.

    Grouping the result by position profiles any number of columns with one small aggregate, whereas
    one aggregate per column exceeds Spark's codegen limits at a few dozen columns. A None entry in
    ``columns`` reserves a position without reading a column.
    """
    value_exprs = [
        "NULL" if name is None else sql_text.number(name) for name in columns
    ]
    array_expr = f"CAST(array({', '.join(value_exprs)}) AS ARRAY<DOUBLE>)"
    unpivoted_df = df.selectExpr(
        *quote_identifiers(id_columns), f"posexplode({array_expr}) AS (position, value)"
    )
    return unpivoted_df if keep_gaps else unpivoted_df.where("value IS NOT NULL")


def unpivot_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to rows of ``position`` (the index in ``columns``) and a STRING ``value``, dropping nulls."""
    value_exprs = ", ".join(f"string({name})" for name in quote_identifiers(columns))
    unpivoted_df = df.selectExpr(
        f"posexplode(CAST(array({value_exprs}) AS ARRAY<STRING>)) AS (position, value)"
    )
    return unpivoted_df.where("value IS NOT NULL")


def lookup_name(names: Sequence[str], position_column: str = "position") -> Column:
    """Look up the entry of ``names`` at each unpivoted row's position."""
    return F.get(F.lit(list(names)).cast("array<string>"), column(position_column))


def lookup_number(
    numbers: Iterable[float | None], position_column: str = "position"
) -> Column:
    """Look up the entry of ``numbers`` at each unpivoted row's position."""
    return F.expr(
        f"get({sql_text.double_array_literal(numbers)}, {quote_identifier(position_column)})"
    )


def make_temp_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing_columns, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_columns:
        name += "_"
    return name
