"""Feature encoding: one-hot indicators and polynomial features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.scalars import column
from tablewright.functions.sql_text import quote_identifier, quote_identifiers
from tablewright.operators.joins import Pinned, join_group_stats, checkpoint_with_stats
from tablewright.operators.missing import drop_missing
from tablewright.operators.ordering import add_row_numbers, sort_rows
from tablewright.operators.tables import get_columns_except

HOT_POSITION = "hot_position"


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder that drops the first level. That level, missing values and unseen levels encode as all zeros."""

    source: str
    levels: list[Any]
    prefix: str

    @property
    def indicators(self) -> list[str]:
        """The names of the indicator columns."""
        return [f"{self.prefix}{level}" for level in self.levels[1:]]

    def hot_position(self) -> Column:
        """Return the 1-based index of the active indicator, or null if none is active."""
        if not self.indicators:
            return F.lit(None).cast("int")
        return F.nullifzero(
            F.array_position(F.lit(self.levels[1:]), column(self.source)).cast("int")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the indicator columns in level order."""
        return self.widen(df.withColumn("_hot", self.hot_position()), "_hot")

    def widen(self, df: DataFrame, index_col: str = HOT_POSITION) -> DataFrame:
        """Replace the column holding the active indicator's index with the full set of indicator columns."""
        indexed_names = enumerate(self.indicators, start=1)
        indicator_exprs = [
            f"int({quote_identifier(index_col)} <=> {index}) AS {quote_identifier(name)}"
            for index, name in indexed_names
        ]
        return df.selectExpr(
            *quote_identifiers(get_columns_except(df, [index_col])), *indicator_exprs
        )


@dataclass(frozen=True)
class SparseOneHotEncoder:
    """Sparse form of ``OneHotEncoder``. Levels are stored in a DataFrame, so cardinality is not limited."""

    source: str
    table: Pinned

    @property
    def n_indicators(self) -> int:
        """The number of levels, excluding the first."""
        return self.table.metrics["n_indicators"] or 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``hot_position``: the 1-based index of the active indicator, or null if none is active."""
        return join_group_stats(df, self.table, [self.source], "left").drop(
            "_level_size"
        )

    def encoder(self, prefix: str) -> OneHotEncoder:
        """Convert to a dense encoder. Levels are collected to the driver because they become column names."""
        level_rows = (
            drop_missing(self.table.rows, [self.source])
            .select(HOT_POSITION, column(self.source))
            .collect()
        )
        return OneHotEncoder(
            self.source,
            [level for _, level in sorted(level_rows, key=lambda row: row[0] or 0)],
            prefix,
        )


def fit_one_hot(
    df: DataFrame, source: str, *, prefix: str | None = None
) -> OneHotEncoder:
    """Fit an encoder on a column's sorted levels. Indicators are named ``<source>_<level>`` unless ``prefix`` is given."""
    return fit_sparse_one_hot(df, source).encoder(
        f"{source}_" if prefix is None else prefix
    )


def fit_sparse_one_hot(df: DataFrame, source: str) -> SparseOneHotEncoder:
    """Index a column's sorted levels. Missing values are also counted, so joins can salt them like any hot key."""
    counts_df = df.groupBy(column(source)).agg(F.count("*").alias("_level_size"))
    is_present = sql_text.is_present(df.schema[source])
    numbered_df = add_row_numbers(sort_rows(counts_df, [source]), HOT_POSITION)
    levels_df = numbered_df.withColumn(
        HOT_POSITION,
        F.expr(f"if({is_present}, nullif(int({HOT_POSITION}) - 1, 0), NULL)"),
    )
    return SparseOneHotEncoder(
        source,
        checkpoint_with_stats(
            levels_df, group_size="_level_size", n_indicators=F.max(HOT_POSITION)
        ),
    )


def monomials(n_features: int, degree: int) -> list[tuple[int, ...]]:
    """Return the feature indexes of each monomial of degree 1 to ``degree``, in the order a, b, aa, ab, bb."""
    if degree < 1:
        raise ValueError(f"degree must be at least 1, got {degree}")
    return [
        term
        for term_degree in range(1, degree + 1)
        for term in combinations_with_replacement(range(n_features), term_degree)
    ]


def polynomial_terms(features: Sequence[str], degree: int) -> list[tuple[str, str]]:
    """Return each monomial's name (its factor names joined with underscores) and SQL expression."""
    terms = [
        [features[index] for index in term] for term in monomials(len(features), degree)
    ]
    return [
        ("_".join(factors), " * ".join(map(sql_text.number, factors)))
        for factors in terms
    ]


def polynomial_features(
    df: DataFrame, features: Sequence[str], degree: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, a ``bias`` of 1 and every monomial. A missing value nulls only the terms that use it."""
    term_exprs = [
        f"{product} AS {quote_identifier(name)}"
        for name, product in polynomial_terms(features, degree)
    ]
    return df.selectExpr(*quote_identifiers(keep), "1D AS bias", *term_exprs)
