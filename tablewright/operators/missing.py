"""Detect, drop and impute missing values. Null and NaN count as missing; empty and blank strings do not."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import aggregates, sql_text
from tablewright.functions.scalars import column, number
from tablewright.functions.sql_text import quote_identifier, quote_identifiers
from tablewright.operators.quantiles import compute_column_quantiles
from tablewright.operators.tables import (
    get_categorical_columns,
    drop_columns,
    get_columns_except,
    require_columns,
    unpivot_numeric,
)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null."""
    return _replace_columns(
        df,
        {
            field.name: sql_text.nan_as_null(field)
            for field in df.schema
            if sql_text.can_be_nan(field)
        },
    )


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as a CSV round trip does."""
    return _replace_columns(
        df,
        {
            name: f"if({quote_identifier(name)} = '', NULL, {quote_identifier(name)})"
            for name in get_categorical_columns(df)
        },
    )


def build_not_missing_exprs(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build one SQL predicate per column that is true where the value is not missing."""
    require_columns(df, columns)
    return [sql_text.is_present(df.schema[name]) for name in columns]


def count_missing_per_row(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count each row's missing values across ``columns``."""
    # Float addition needs no overflow checks, which keeps the generated code for wide tables small enough to compile.
    non_missing_flags = [
        f"float({sql_text.nan_as_null(df.schema[name])} IS NOT NULL)"
        for name in columns
    ]
    return F.expr(f"{len(columns)} - int({sql_text.total(non_missing_flags)})")


def count_non_missing_per_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with ``n_rows`` and ``filled``, an array of non-missing counts per column."""
    counts_sql = ", ".join(
        f"count_if({is_present})" for is_present in build_not_missing_exprs(df, columns)
    )
    return df.selectExpr(
        "count(*) AS n_rows", f"CAST(array({counts_sql}) AS ARRAY<BIGINT>) AS filled"
    )


def drop_missing(
    df: DataFrame, columns: Sequence[str] | None = None, *, exempt: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all by default), ignoring ``exempt`` columns."""
    required_cols = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in exempt
    ]
    return (
        df.where(" AND ".join(build_not_missing_exprs(df, required_cols)))
        if required_cols
        else df
    )


def fill_constants(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with the per-column constants in ``fill_values``."""
    fill_specs = zip(
        fill_values.items(), build_not_missing_exprs(df, list(fill_values))
    )
    return df.withColumns(
        {
            name: F.when(F.expr(is_present), column(name)).otherwise(value)
            for (name, value), is_present in fill_specs
        }
    )


def filter_with_default(
    df: DataFrame, name: str, default: Any, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Fill a column's missing values with ``default``, flag them in ``was_missing``, then filter by ``predicate``."""
    flagged_df = df.withColumn(
        "was_missing", ~F.expr(build_not_missing_exprs(df, [name])[0])
    )
    return fill_constants(flagged_df, {name: default}).where(predicate(column(name)))


def get_required_count(fraction: float, total: int) -> int:
    """Return ``fraction`` of ``total`` as a count threshold, rounding half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, got {fraction}")
    return round(fraction * total)


def drop_sparse(
    df: DataFrame,
    column_threshold: float = 0.5,
    row_threshold: float = 0.75,
    *,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Drop sparse columns, then rows that are sparse in the remaining columns.

    Each threshold is a minimum non-missing fraction. ``keys`` are always kept and are excluded from the counts.
    """
    value_cols = get_columns_except(df, keys)
    n_rows, non_missing_counts = count_non_missing_per_column(df, value_cols).first()
    sparse_cols = [
        name
        for name, count in zip(value_cols, non_missing_counts)
        if count < get_required_count(column_threshold, n_rows)
    ]
    dense_cols = [name for name in value_cols if name not in sparse_cols]
    return drop_columns(df, sparse_cols).dropna(
        thresh=get_required_count(row_threshold, len(dense_cols)),
        subset=quote_identifiers(dense_cols),
    )


def prune_columns_and_rows(
    df: DataFrame,
    cols_to_drop: Sequence[str] = (),
    column_threshold: float = 0.5,
    row_threshold: float = 0.75,
    *,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Drop ``cols_to_drop``, then sparse columns, then sparse rows."""
    return drop_sparse(
        drop_columns(df, cols_to_drop), column_threshold, row_threshold, keys=keys
    )


@dataclass(frozen=True)
class ValidityBitmask:
    """A per-row bitmask with one validity bit per column, for checking missingness without reading the values."""

    columns: list[str]

    @property
    def words(self) -> list[str]:
        """The names of the columns that store the bitmask words."""
        return list(self._masks(self.columns))

    def record(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Record the validity bits for ``columns``, preserving any bits already set."""
        bit_exprs = {
            word: [word if word in df.columns else "0L"] for word in self.words
        }
        for name, is_present in zip(columns, build_not_missing_exprs(df, columns)):
            [(word, mask)] = self._masks([name]).items()
            bit_exprs[word].append(f"if({is_present}, {mask}L, 0L)")
        return df.withColumns(
            {word: F.expr(" | ".join(exprs)) for word, exprs in bit_exprs.items()}
        )

    def all_filled(self, columns: Sequence[str]) -> str:
        """Return a SQL predicate that is true where none of ``columns`` is missing."""
        return " AND ".join(
            f"({word} & {mask}L) = {mask}L"
            for word, mask in self._masks(columns).items()
        )

    def count_filled(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that counts a row's non-missing values across ``columns``."""
        return sql_text.total(
            [
                f"bit_count({word} & {mask}L)"
                for word, mask in self._masks(columns).items()
            ]
        )

    def tally(self, df: DataFrame) -> tuple[int, dict[str, int]]:
        """Return the row count and each column's non-missing count."""
        count_exprs = [f"count_if({self.all_filled([name])})" for name in self.columns]
        n_rows, *non_missing_counts = df.selectExpr("count(*)", *count_exprs).first()
        return n_rows, dict(zip(self.columns, non_missing_counts))

    def _masks(self, columns: Sequence[str]) -> dict[str, int]:
        masks = defaultdict(int)
        for word, bit in (divmod(self.columns.index(name), 63) for name in columns):
            masks[f"_fill_bits_{word}"] |= 1 << bit
        return masks


@dataclass(frozen=True)
class Imputer:
    """Replaces null, NaN and per-column sentinels with fitted fill values. Imputed columns become DOUBLE."""

    fills: dict[str, float | None]
    sentinels: dict[str, float | None]

    def filled(self, name: str) -> Column:
        """Return the column with its missing values imputed."""
        return F.coalesce(
            _sentinel_to_null(name, self.sentinels[name]), F.lit(self.fills[name])
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values, replacing the original columns."""
        return df.withColumns({name: self.filled(name) for name in self.fills})


def fit_imputer(
    train: DataFrame, sentinels: Mapping[str, float | None], strategy: str = "mean"
) -> Imputer:
    """Fit an imputer for the columns in ``sentinels``, which maps each to its missing-value sentinel or None.

    The strategies are mean, median, most_frequent (the smallest on a tie) and constant (zero).
    """
    if strategy not in IMPUTE_STRATEGIES:
        raise ValueError(
            f"strategy must be one of {list(IMPUTE_STRATEGIES)}, got {strategy!r}"
        )
    observed_df = train.select(
        *[
            _sentinel_to_null(name, sentinel).alias(name)
            for name, sentinel in sentinels.items()
        ]
    )
    fill_values = IMPUTE_STRATEGIES[strategy](observed_df)
    return Imputer(
        {name: fill_values.get(position) for position, name in enumerate(sentinels)},
        dict(sentinels),
    )


def _replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    aliased_exprs = {
        name: f"{expr} AS {quote_identifier(name)}" for name, expr in exprs.items()
    }
    return df.selectExpr(
        *[aliased_exprs.get(name, quote_identifier(name)) for name in df.columns]
    )


def _sentinel_to_null(name: str, sentinel: float | None) -> Column:
    return (
        number(name)
        if sentinel is None
        else F.nullif(number(name), F.lit(float(sentinel)))
    )


def _compute_means(df: DataFrame) -> dict[int, float]:
    return dict(
        unpivot_numeric(df, df.columns)
        .groupBy("position")
        .agg(aggregates.mean(F.col("value")))
        .collect()
    )


def _compute_medians(df: DataFrame) -> dict[int, float | None]:
    return dict(
        enumerate(
            quantiles.at(0.5)
            for quantiles in compute_column_quantiles(df, df.columns, [0.5]).values()
        )
    )


def _compute_modes(df: DataFrame) -> dict[int, float]:
    counts_df = unpivot_numeric(df, df.columns).groupBy("position", "value").count()
    return dict(
        counts_df.groupBy("position")
        .agg(F.expr("min_by(value, struct(-count, value))"))
        .collect()
    )


def _get_zero_fill_values(df: DataFrame) -> dict[int, float]:
    return dict.fromkeys(range(len(df.columns)), 0.0)


IMPUTE_STRATEGIES = {
    "mean": _compute_means,
    "median": _compute_medians,
    "most_frequent": _compute_modes,
    "constant": _get_zero_fill_values,
}
