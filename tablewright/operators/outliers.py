"""Detect, drop, score and cap outliers using Tukey's fences, based on the interquartile range (IQR)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.scalars import number
from tablewright.functions.sql_text import double, quote_identifiers
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats
from tablewright.operators.profiling import describe
from tablewright.operators.quantiles import compute_column_quantiles
from tablewright.operators.sketches import approx_quantiles
from tablewright.operators.tables import (
    move_to_front,
    lookup_name,
    lookup_number,
    unpivot_numeric,
)
from tablewright.sources.literal import create_local_df

TUKEY_MULTIPLIER = 1.5
EXCESS_SUFFIX = "_outliers_upper"
CAPPED_SUFFIX = "_capped"


@dataclass(frozen=True)
class Fence:
    """A column's non-missing count, quartiles and fences. If it has no values, all fields except ``n`` are None."""

    n: int = 0
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, n: int, q1: float, q3: float, multiplier: float) -> "Fence":
        """Build fences ``multiplier`` times the IQR below ``q1`` and above ``q3``."""
        return cls(n, q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))


@dataclass(frozen=True)
class IqrBounds:
    """Per-column fences, all computed from the same unfiltered rows."""

    by_column: dict[str, Fence]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its count, quartiles and fences."""
        rows = [
            (name, f.n, f.q1, f.q3, f.lower, f.upper)
            for name, f in self.by_column.items()
        ]
        schema = "column_name string, n bigint, q1 double, q3 double, lower_fence double, upper_fence double"
        return create_local_df(spark, rows, schema)

    def is_outlier(self, *columns: str) -> Column:
        """Flag rows where any of ``columns`` (all by default) is strictly outside its fences, ignoring missing values."""
        conditions = [
            f"{sql_text.number(name)} NOT BETWEEN {double(fence.lower)} AND {double(fence.upper)}"
            for name, fence in self._chosen(columns)
        ]
        return F.expr(f"coalesce({' OR '.join(['false', *conditions])}, false)")

    def drop_outliers(self, df: DataFrame) -> DataFrame:
        """Drop rows with an outlier and move the fitted columns to the front. Values equal to a fence are kept."""
        return move_to_front(df.where(~self.is_outlier()), list(self.by_column))

    def keep_strictly_inside(self, df: DataFrame) -> DataFrame:
        """Keep rows strictly inside all fences, dropping those where a value is missing or equal to a fence."""
        for name, fence in self.by_column.items():
            df = df.where((number(name) > fence.lower) & (number(name) < fence.upper))
        return df

    def add_upper_excess(self, df: DataFrame, *columns: str) -> DataFrame:
        """Append ``<column>_outliers_upper``: the value's excess over its upper fence, floored at 0."""
        excess = {
            name: number(name) - fence.upper for name, fence in self._chosen(columns)
        }
        return df.withColumns(
            {
                name + EXCESS_SUFFIX: F.when(diff < 0, 0.0).otherwise(diff)
                for name, diff in excess.items()
            }
        )

    def add_capped(self, df: DataFrame, *columns: str) -> DataFrame:
        """Append ``<column>_capped``: the value clipped to its upper fence. The lower fence is not applied."""
        return df.withColumns(
            {
                name
                + CAPPED_SUFFIX: F.when(
                    number(name) > fence.upper, fence.upper
                ).otherwise(number(name))
                for name, fence in self._chosen(columns)
            }
        )

    def list_outliers(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per outlier, with the fence it crosses and the outlier count for that column and side."""
        columns = list(self.by_column)
        value = F.col("value")
        lower = lookup_number(fence.lower for fence in self.by_column.values())
        upper = lookup_number(fence.upper for fence in self.by_column.values())
        outliers_df = (
            unpivot_numeric(df.where(self.is_outlier()), columns, keys)
            .where(~value.between(lower, upper))
            .select(
                *quote_identifiers(keys),
                lookup_name(columns).alias("column_name"),
                value,
                F.when(value > upper, "upper").otherwise("lower").alias("side"),
                F.when(value > upper, upper).otherwise(lower).alias("fence"),
            )
        )
        counts_df = outliers_df.groupBy("column_name", "side").agg(
            F.count("*").alias("side_count")
        )
        return join_group_stats(
            outliers_df, checkpoint_with_stats(counts_df), ["column_name", "side"]
        )

    def _chosen(self, columns: Sequence[str]) -> list[tuple[str, Fence]]:
        return [(name, self.by_column[name]) for name in columns or self.by_column]


def fit_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = TUKEY_MULTIPLIER,
    *,
    rank_error: float = 0.0,
) -> IqrBounds:
    """Fit fences ``multiplier`` times the IQR beyond the quartiles, which are exact unless ``rank_error`` is set."""
    if rank_error:
        approx_quartiles = approx_quantiles(df, columns, [0.25, 0.75], rank_error)
        quartiles = {
            name: (n, *values) for name, (n, values) in approx_quartiles.items() if n
        }
    else:
        exact_quartiles = compute_column_quantiles(df, columns, [0.25, 0.75])
        quartiles = {
            name: (stats.n, stats.at(0.25), stats.at(0.75))
            for name, stats in exact_quartiles.items()
            if stats.n
        }
    return IqrBounds(
        {
            name: (
                Fence.around(*quartiles[name], multiplier)
                if name in quartiles
                else Fence()
            )
            for name in columns
        }
    )


def describe_upper_excess(scored_df: DataFrame) -> DataFrame:
    """Compute summary statistics for the positive values of every ``_outliers_upper`` column."""
    excess_cols = [name for name in scored_df.columns if name.endswith(EXCESS_SUFFIX)]
    return describe(
        scored_df.select(
            *[
                F.when(number(name) > 0, number(name)).alias(name)
                for name in excess_cols
            ]
        )
    )
