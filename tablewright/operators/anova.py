"""One-way analysis of variance (ANOVA), for testing whether a target's mean differs between groups."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import aggregates
from tablewright.functions.probability import f_survival
from tablewright.functions.scalars import column, number
from tablewright.functions.sql_text import quote_identifiers
from tablewright.operators.joins import checkpoint_with_stats
from tablewright.operators.missing import drop_missing, nan_to_null
from tablewright.operators.tables import lookup_number, select_columns
from tablewright.sources.literal import create_local_df

MOMENTS = ("n", "mean", "within")


@dataclass(frozen=True)
class LevelComparison:
    """The row count and mean of each compared level, and the result of the F-test across them."""

    sizes: dict[Any, int]
    means: dict[Any, float | None]
    f_stat: float | None
    p_value: float | None


def compare_levels(
    df: DataFrame, group_column: str, levels: Sequence[Any], target: str
) -> LevelComparison:
    """Run a one-way ANOVA of the target across the given levels of ``group_column``, ignoring other levels."""
    filtered_df = drop_missing(df, [target]).where(
        column(group_column).isin(list(levels))
    )
    groups = (
        filtered_df.groupBy(column(group_column).alias("level"))
        .agg(*_group_moments(number(target)))
        .collect()
    )
    n = sum(row.n for row in groups)
    grand_mean = sum(row.n / n * row.mean for row in groups)
    ss_between = sum(row.n * (row.mean - grand_mean) ** 2 for row in groups)
    return LevelComparison(
        dict.fromkeys(levels, 0) | {row.level: row.n for row in groups},
        dict.fromkeys(levels) | {row.level: row.mean for row in groups},
        *_f_test(n, len(groups), ss_between, sum(row.within for row in groups)),
    )


def compute_partial_moments(
    df: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Pre-aggregate the target to ``n``, ``mean`` and ``within`` (sum of squares) per key, to reduce join input."""
    return (
        drop_missing(df, [target])
        .groupBy(*quote_identifiers(keys))
        .agg(*_group_moments(number(target)))
    )


def anova_by_category(
    df: DataFrame, categories: Sequence[str], target: str
) -> DataFrame:
    """Run a one-way ANOVA of the target for each categorical column, of any cardinality, in a single scan.

    Each test excludes only the rows where the target or its own category is missing.
    """
    row_moments = {"n": F.lit(1), "mean": number(target), "within": F.lit(0.0)}
    return anova_from_moments(
        drop_missing(df, [target]).withColumns(row_moments), categories
    )


def anova_from_moments(moments_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Run the same tests as ``anova_by_category`` on rows pre-aggregated by ``compute_partial_moments``."""
    level_columns = [f"level_{position}" for position in range(len(categories))]
    partials_df = nan_to_null(
        select_columns(moments_df, [*categories, *MOMENTS]).toDF(
            *level_columns, *MOMENTS
        )
    )
    when_clauses = " ".join(
        f"WHEN {level} IS NOT NULL THEN {position}"
        for position, level in enumerate(level_columns)
    )
    grand_means = {
        level: F.expr(
            f"sum(if(position = {position}, n * mean, NULL)) / sum(if(position = {position}, n, NULL))"
        )
        for position, level in enumerate(level_columns)
    }
    groups = checkpoint_with_stats(
        partials_df.groupingSets([[level] for level in level_columns], *level_columns)
        .agg(*_merged_moments())
        .selectExpr(f"CASE {when_clauses} END AS position", "n", "mean", "within")
        .where("position IS NOT NULL"),
        **grand_means,
    )
    ss_between = (
        F.col("n")
        * (
            F.col("mean")
            - lookup_number(groups.metrics[level] for level in level_columns)
        )
        ** 2
    )
    totals_df = groups.rows.groupBy("position").agg(
        F.sum("n"), F.count("*"), F.sum(ss_between), F.sum("within")
    )
    totals_by_position = {position: totals for position, *totals in totals_df.collect()}

    results = []
    for position, category in enumerate(categories):
        n, n_groups, *sums_of_squares = totals_by_position.get(
            position, (0, 0, 0.0, 0.0)
        )
        results.append((category, n, n_groups, *_f_test(n, n_groups, *sums_of_squares)))
    schema = "category string, n bigint, n_groups bigint, f_stat double, p_value double"
    return create_local_df(moments_df.sparkSession, results, schema)


def _group_moments(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n"),
        aggregates.mean(value).alias("mean"),
        aggregates.sum_of_squares(value).alias("within"),
    ]


def _merged_moments() -> list[Column]:
    """Build the aggregate expressions that merge a group's partial moments."""
    group_mean = "sum(n * mean) / sum(n)"
    # Compute sum(n * (mean - group_mean)^2) from centred sums to avoid losing precision to a large common offset.
    ss_between_partials = (
        f"greatest(regr_sxy(n * mean, mean) - {group_mean} * regr_sxy(n, mean), 0)"
    )
    return [
        F.expr("sum(n) AS n"),
        F.expr(f"if(min(mean) = max(mean), min(mean), {group_mean}) AS mean"),
        F.expr(
            f"sum(within) + if(min(mean) = max(mean), 0, {ss_between_partials}) AS within"
        ),
    ]


def _f_test(
    n: int, n_groups: int, ss_between: float, ss_within: float
) -> tuple[float | None, float | None]:
    """Return the F statistic and p-value. Both are None with fewer than two groups or no within-group variance."""
    if n_groups < 2 or not ss_within:
        return None, None
    f_stat = (ss_between / (n_groups - 1)) / (ss_within / (n - n_groups))
    return f_stat, f_survival(f_stat, n_groups - 1, n - n_groups)
