"""Statistics for box, letter-value and violin plots, for any number of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import aggregates, sql_text
from tablewright.functions.sql_text import quote_identifiers
from tablewright.operators.histograms import choose_bins, count_bins
from tablewright.operators.joins import Pinned, join_group_stats, checkpoint_with_stats
from tablewright.operators.missing import drop_missing, nan_to_null
from tablewright.operators.outliers import TUKEY_MULTIPLIER
from tablewright.operators.quantiles import (
    FIVE_NUMBER_PROBABILITIES,
    QUARTILES,
    compute_column_quantiles,
    compute_grouped_quantiles,
)
from tablewright.operators.tables import lookup_name, unpivot_numeric, union_all
from tablewright.session import run_concurrently

BOX_COLUMNS = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]

# Letter values are computed to depth floor(log2(n)) - 3. The probability array holds the median, then a
# lower and an upper probability per depth, so the quartiles are at indexes 1 and 2.
LETTER_VALUE_DEPTHS = "sequence(1, greatest(1, length(bin(n)) - 4))"
LETTER_VALUE_PROBABILITIES = f"""concat(
    array(0.5D), flatten(transform({LETTER_VALUE_DEPTHS}, d -> array(pow(2, -d - 1), 1 - pow(2, -d - 1)))))"""
BOX_PROBABILITIES = (0.5, 0.25, 0.75)

DENSITY_POINTS = 100
# Densities below this fraction of their curve's peak are set to 0.
DENSITY_FLOOR = 1e-12
# These three settings keep the series and kernel tail truncation errors below double precision.
BINS_PER_BANDWIDTH = 32
SERIES_TERMS = 12
KERNEL_CUTOFF_BANDWIDTHS = 14


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute n, exact quartiles, whiskers (the extreme values within Tukey's fences) and n_outliers per group."""
    values_df, keys = _select_grouped_values(df, value, by)
    return _restore_group_names(
        _compute_box_stats(
            values_df,
            keys,
            checkpoint_with_stats(
                compute_grouped_quantiles(values_df, keys, BOX_PROBABILITIES)
            ),
        ),
        by,
    )


def letter_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact quantiles at 2^-(d+1) from each tail per group and depth d. Group size sets the maximum depth."""
    values_df, keys = _select_grouped_values(df, value, by)
    return _restore_group_names(
        _extract_letter_values(
            compute_grouped_quantiles(values_df, keys, LETTER_VALUE_PROBABILITIES), keys
        ),
        by,
    )


def density_curves(
    df: DataFrame, value: str, by: Sequence[str] = (), points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on a uniform grid extending two bandwidths past the data.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.
    """
    values_df, keys = _select_grouped_values(df, value, by)
    return _restore_group_names(
        _estimate_densities(
            values_df, keys, _build_density_grids(values_df, keys, points), points
        ),
        by,
    )


def category_profiles(
    df: DataFrame, categories: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute box plot, letter-value and density statistics for every measure at every level of every category.

    Output rows are (category, level, measure, stat, idx, value), where idx is 0 for a box plot statistic, the
    depth for a letter value or the grid index for a density curve. All groups share the same scans.
    """
    string_casts = ", ".join(
        f"string({name})" for name in quote_identifiers(categories)
    )
    levels_df = nan_to_null(df).selectExpr(
        *quote_identifiers(measures),
        f"posexplode(array({string_casts})) AS (_category, _level)",
    )
    values_df = unpivot_numeric(
        levels_df.where("_level IS NOT NULL"), measures, ["_category", "_level"]
    )
    keys = ["_category", "_level", "position"]
    quantiles, grids = run_concurrently(
        df.sparkSession,
        [
            lambda: checkpoint_with_stats(
                compute_grouped_quantiles(values_df, keys, LETTER_VALUE_PROBABILITIES)
            ),
            lambda: _build_density_grids(values_df, keys, DENSITY_POINTS),
        ],
    )

    def unpivot_stats(
        stats_df: DataFrame, idx_expr: str, stat_cols: Sequence[str]
    ) -> DataFrame:
        stack_args = ", ".join(f"'{name}', double({name})" for name in stat_cols)
        return stats_df.selectExpr(
            *keys,
            f"{idx_expr} AS idx",
            f"stack({len(stat_cols)}, {stack_args}) AS (stat, value)",
        )

    stats_dfs = [
        unpivot_stats(
            _compute_box_stats(values_df, keys, quantiles), "0", ["n", *BOX_COLUMNS]
        ),
        unpivot_stats(
            _extract_letter_values(quantiles.rows, keys),
            "depth",
            ["lower_value", "upper_value"],
        ),
        unpivot_stats(
            _estimate_densities(values_df, keys, grids, DENSITY_POINTS),
            "point",
            ["x", "density"],
        ),
    ]
    return union_all(stats_dfs).select(
        lookup_name(categories, "_category").alias("category"),
        F.col("_level").alias("level"),
        lookup_name(measures).alias("measure"),
        "stat",
        "idx",
        "value",
    )


def summarize_distribution(df: DataFrame, value: str) -> DataFrame:
    """Return a column's non-empty histogram bins, with its mean and box plot statistics repeated in every row."""
    quantiles = compute_column_quantiles(df, [value], FIVE_NUMBER_PROBABILITIES)[value]
    q1, median, q3 = map(quantiles.at, QUARTILES)
    whisker_exprs = _whisker_exprs(sql_text.double(q1), sql_text.double(q3))
    mean, low, high, n_outliers = (
        unpivot_numeric(df, [value]).selectExpr("avg(value)", *whisker_exprs).first()
    )
    summary_stats = {
        "mean": mean,
        "q1": q1,
        "median": median,
        "q3": q3,
        "lower_whisker": low,
        "upper_whisker": high,
    }
    return count_bins(
        df, {value: choose_bins(quantiles)} if quantiles.n else {}
    ).selectExpr(
        "bin",
        "lo",
        "hi",
        "frequency",
        *[
            f"{sql_text.double(statistic)} AS {name}"
            for name, statistic in summary_stats.items()
        ],
        f"{n_outliers}L AS n_outliers",
    )


def _select_grouped_values(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Select non-missing values with internal aliases for the group keys. Without ``by``, all rows form one group."""
    key_exprs = {
        f"_group_{index}": source
        for index, source in enumerate(quote_identifiers(by) or ["explode(array(0))"])
    }
    aliased_keys = [f"{source} AS {key}" for key, source in key_exprs.items()]
    return drop_missing(df, [*by, value_col]).selectExpr(
        *aliased_keys, f"{sql_text.number(value_col)} AS value"
    ), list(key_exprs)


def _restore_group_names(result_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return result_df.withColumnsRenamed(
        {f"_group_{index}": name for index, name in enumerate(by)}
    ).drop("_group_0")


def _whisker_exprs(q1: str, q3: str) -> list[str]:
    fence_offset = f"{TUKEY_MULTIPLIER}D * ({q3} - {q1})"
    within_fences = f"value BETWEEN {q1} - {fence_offset} AND {q3} + {fence_offset}"
    return [
        f"min(if({within_fences}, value, NULL)) AS lower_whisker",
        f"max(if({within_fences}, value, NULL)) AS upper_whisker",
        f"count_if(NOT ({within_fences})) AS n_outliers",
    ]


def _compute_box_stats(
    values_df: DataFrame, keys: Sequence[str], quantiles: Pinned
) -> DataFrame:
    quartile_exprs = [
        "quantiles[1] AS q1",
        "quantiles[0] AS median",
        "quantiles[2] AS q3",
    ]
    joined_df = join_group_stats(values_df, quantiles, keys).selectExpr(
        *keys, "value", "n", *quartile_exprs
    )
    return joined_df.groupBy(*keys, "n", "q1", "median", "q3").agg(
        *map(F.expr, _whisker_exprs("q1", "q3"))
    )


def _extract_letter_values(quantiles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return quantiles_df.selectExpr(
        "*", f"explode({LETTER_VALUE_DEPTHS}) AS depth"
    ).selectExpr(
        *keys,
        "depth",
        "n",
        "quantiles[2 * depth - 1] AS lower_value",
        "quantiles[2 * depth] AS upper_value",
    )


def _build_density_grids(
    values_df: DataFrame, keys: Sequence[str], points: int
) -> Pinned:
    """Compute the row count, bandwidth, and grid ``start`` and ``step`` for each non-constant group."""
    value = F.col("value")
    stats_df = values_df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (aggregates.sample_stddev(value) * F.pow(F.count(value), -0.2)).alias(
            "bandwidth"
        ),
    )
    grid_exprs = [
        "low - 2 * bandwidth AS start",
        f"(high - low + 4 * bandwidth) / {points - 1} AS step",
    ]
    return checkpoint_with_stats(
        stats_df.where("bandwidth > 0").selectExpr(*keys, "n", "bandwidth", *grid_exprs)
    )


def _estimate_densities(
    values_df: DataFrame, keys: Sequence[str], grids: Pinned, points: int
) -> DataFrame:
    """Sum the kernels using the fast Gauss transform (Greengard and Strain, 1991).

    A value at offset t from the centre of its narrow bin adds exp(-z^2/2) * exp(-t^2/2) * exp(z*t)
    to a grid point at offset z. A Taylor expansion of the last factor reduces each bin to a few
    moments, so each row is processed once rather than once per grid point.
    """
    grid_cols = [*keys, "n", "bandwidth", "start", "step"]
    moment_exprs = [
        F.expr(f"sum(damping{' * t' * power}) AS m{power}")
        for power in range(SERIES_TERMS)
    ]
    moments_df = (
        join_group_stats(values_df, grids, keys)
        .selectExpr(*grid_cols, "(value - start) / bandwidth AS u")
        .selectExpr(
            "*", f"rint(u * {BINS_PER_BANDWIDTH}) / {BINS_PER_BANDWIDTH} AS middle"
        )
        .selectExpr(
            "*", "u - middle AS t", "exp(-(u - middle) * (u - middle) / 2) AS damping"
        )
        .groupBy(*grid_cols, "middle")
        .agg(*moment_exprs)
    )
    series_expr = f"m{SERIES_TERMS - 1}"
    for power in range(SERIES_TERMS - 1, 0, -1):
        series_expr = f"(m{power - 1} + z / {power} * {series_expr})"
    first_point = f"int(greatest(0, floor((middle - {KERNEL_CUTOFF_BANDWIDTHS}) * bandwidth / step)))"
    last_point = f"int(least({points - 1}, ceil((middle + {KERNEL_CUTOFF_BANDWIDTHS}) * bandwidth / step)))"
    curves_df = (
        moments_df.selectExpr(
            "*", f"explode(sequence({first_point}, {last_point})) AS point"
        )
        .selectExpr("*", "point * step / bandwidth - middle AS z")
        .selectExpr(*grid_cols, "point", f"exp(-z * z / 2) * {series_expr} AS kernels")
        .union(
            grids.rows.selectExpr(
                *grid_cols, f"explode(sequence(0, {points - 1}))", "0D"
            )
        )
        .groupBy(*grid_cols, "point")
        .agg(F.expr("sum(kernels) / (n * bandwidth * sqrt(2 * pi())) AS density"))
    )
    is_negligible = F.col("density") < DENSITY_FLOOR * F.max("density").over(
        Window.partitionBy(*keys)
    )
    density = F.when(is_negligible, 0.0).otherwise(F.col("density")).alias("density")
    return curves_df.select(
        *keys, "point", "bandwidth", F.expr("start + point * step AS x"), density
    )
