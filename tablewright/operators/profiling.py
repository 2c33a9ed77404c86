"""Table profiling: row counts, data types, missing values, duplicates, summary statistics and frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import aggregates
from tablewright.functions.scalars import column, number
from tablewright.functions.sql_text import quote_identifiers
from tablewright.operators.histograms import Bins, count_bins
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats
from tablewright.operators.missing import (
    drop_missing,
    count_missing_per_row,
    nan_to_null,
    count_non_missing_per_column,
)
from tablewright.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    compute_bucket_stats,
)
from tablewright.operators.tables import (
    get_categorical_columns,
    lookup_name,
    get_numeric_columns,
    get_columns_except,
    select_columns,
    unpivot_numeric,
    unpivot_strings,
    union_all,
)
from tablewright.session import run_concurrently
from tablewright.sources.literal import create_local_df
from tablewright.sources.workspace import checkpoint


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position and data type without scanning the data."""
    rows = [(name, position, dtype) for position, (name, dtype) in enumerate(df.dtypes)]
    return create_local_df(
        df.sparkSession, rows, "column_name string, position int, data_type string"
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, kind (categorical or numeric) and non-missing count."""
    categorical_columns = get_categorical_columns(df)
    return _compute_null_stats(df).select(
        "column_name",
        "position",
        lookup_name([dtype for _, dtype in df.dtypes]).alias("data_type"),
        lookup_name(
            [
                "categorical" if name in categorical_columns else "numeric"
                for name in df.columns
            ]
        ).alias("kind"),
        F.col("non_null").alias("non_null_count"),
    )


def column_nulls(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    return _compute_null_stats(df).select(
        "column_name", "num_rows_missing", "percent_rows_missing"
    )


def row_nulls(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count and percentage of missing values in each row, in descending order.

    Key columns are included in the output but excluded from the counts.
    """
    non_key_columns = get_columns_except(df, keys)
    # Checkpoint before sorting: a range sort reads its input twice, and the counts are far narrower than the table.
    null_counts = checkpoint(
        df.select(
            *quote_identifiers(keys),
            count_missing_per_row(df, non_key_columns).alias("num_cols_missing"),
        )
    )
    return null_counts.select("*", _missing_percent_expr(len(non_key_columns))).orderBy(
        F.desc("num_cols_missing"), *quote_identifiers(keys)
    )


def compute_row_null_distribution(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows by their number of missing values, excluding key columns."""
    non_key_columns = get_columns_except(df, keys)
    return count_rows_by_null_count(
        df, count_missing_per_row(df, non_key_columns), len(non_key_columns)
    )


def count_rows_by_null_count(
    df: DataFrame, null_count: Column, n_columns: int
) -> DataFrame:
    """Like ``compute_row_null_distribution``, but use an existing per-row null count over ``n_columns`` columns."""
    counts = df.groupBy(null_count.alias("num_cols_missing")).agg(
        F.count("*").alias("num_rows")
    )
    return counts.select(
        "num_cols_missing", _missing_percent_expr(n_columns), "num_rows"
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``. Nulls and NaNs compare equal."""
    return (
        nan_to_null(df)
        .groupBy(*quote_identifiers(df.columns))
        .agg(F.count("*").alias("copies"))
    )


def duplicate_count(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count duplicates, ignoring key columns. Return one row with ``n_rows``, ``n_duplicates`` and ``passed``."""
    non_key_df = select_columns(df, get_columns_except(df, keys))
    occurrences = count_row_occurrences(
        non_key_df.toDF(*[f"c{index}" for index in range(len(non_key_df.columns))])
    )
    totals = occurrences.selectExpr(
        "coalesce(sum(copies), 0) AS n_rows",
        "coalesce(sum(copies - 1), 0) AS n_duplicates",
    )
    return totals.selectExpr("*", "n_duplicates = 0 AS passed")


def table_totals(df: DataFrame, value_column: str, **conditions: Column) -> DataFrame:
    """Return one row with the table's shape, one column's count, sum and mean, and a row count per condition."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.count(number(value_column)).alias("n_values"),
        F.coalesce(F.sum(number(value_column)), F.lit(0.0)).alias("sum_value"),
        F.avg(number(value_column)).alias("mean_value"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )


def compute_group_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's row count and column means, excluding rows with a missing key."""
    means = [F.avg(number(name)).alias(f"mean_{name}") for name in columns]
    return (
        drop_missing(df, keys)
        .groupBy(*quote_identifiers(keys))
        .agg(F.count("*").alias("n_rows"), *means)
    )


def compute_group_maxima(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's column maxima, excluding rows with a missing key."""
    maxima = [F.max(column(name)).alias(f"max_{name}") for name in columns]
    return (
        nan_to_null(drop_missing(df, keys))
        .groupBy(*quote_identifiers(keys))
        .agg(*maxima)
    )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute n, n_missing, mean, sample std, min and max per column ``position``. Supports streaming input."""
    value = F.col("value")
    return (
        unpivot_numeric(df, columns, keep_gaps=True)
        .groupBy("position")
        .agg(
            F.count(value).alias("n"),
            F.count_if(value.isNull()).alias("n_missing"),
            aggregates.mean(value).alias("mean"),
            aggregates.sample_stddev(value).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    return _describe_columns(
        df, get_numeric_columns(df) if columns is None else columns
    )[0]


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the frequency ``n`` and ``frequency_rank`` of every value in each categorical column.

    Ties share a rank. Only the distinct frequencies are ranked, and N rows have at most sqrt(2N)
    of them, so a high-cardinality column is never sorted in a single task.
    """
    columns = get_categorical_columns(df) if columns is None else columns
    counts = checkpoint(_count_frequencies(df, columns))
    n_more_frequent = F.sum("count").over(
        Window.partitionBy("position").orderBy(F.desc("n"))
    ) - F.col("count")
    ranks = (
        counts.groupBy("position", "n")
        .count()
        .select("position", "n", (n_more_frequent + 1).alias("frequency_rank"))
    )
    ranked_df = join_group_stats(
        counts, checkpoint_with_stats(ranks), ["position", "n"]
    )
    return ranked_df.select(
        lookup_name(columns).alias("column_name"), "value", "n", "frequency_rank"
    )


def profile_table(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the full table profile in long format: (section, column_name, item, value).

    The sections are info, column_nulls, row_nulls, describe, value_counts and histogram.
    """
    non_key_df = select_columns(df, get_columns_except(df, keys))
    categorical_columns = get_categorical_columns(non_key_df)
    summary_df, bins = _describe_columns(non_key_df, get_numeric_columns(non_key_df))
    sections = [
        _compute_null_stats(non_key_df).selectExpr(
            """stack(3, 'info', column_name, 'non_null', double(non_null),
                        'column_nulls', column_name, 'num_rows_missing', double(num_rows_missing),
                        'column_nulls', column_name, 'percent_rows_missing', percent_rows_missing)"""
        ),
        compute_row_null_distribution(non_key_df).selectExpr(
            "'row_nulls'", "'*'", "string(num_cols_missing)", "double(num_rows)"
        ),
        summary_df.selectExpr(
            "'describe'",
            "column_name",
            """stack(8, 'count', double(n), 'mean', mean, 'std', std, 'min', min,
                        '25%', q1, '50%', median, '75%', q3, 'max', max)""",
        ),
        _count_frequencies(non_key_df, categorical_columns).select(
            F.lit("value_counts"),
            lookup_name(categorical_columns),
            "value",
            F.expr("double(n)"),
        ),
        count_bins(non_key_df, bins).selectExpr(
            "'histogram'", "column_name", "string(bin)", "double(frequency)"
        ),
    ]
    return union_all(
        section.toDF("section", "column_name", "item", "value") for section in sections
    )


def _compute_null_stats(df: DataFrame) -> DataFrame:
    counts = count_non_missing_per_column(df, df.columns).selectExpr(
        "n_rows", "posexplode(filled) AS (position, non_null)"
    )
    return counts.withColumn("column_name", lookup_name(df.columns)).selectExpr(
        "*",
        "n_rows - non_null AS num_rows_missing",
        "try_divide(100D * (n_rows - non_null), n_rows) AS percent_rows_missing",
    )


def _missing_percent_expr(n_columns: int) -> Column:
    return F.expr(
        f"try_divide(100D * num_cols_missing, {n_columns}) AS percent_cols_missing"
    )


def _count_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_strings(df, columns)
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )


def _describe_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Bins]]:
    """Return summary statistics and the histogram bins derived from them.

    Per-bucket moments are computed in the same scan as the bucket counts for the quartiles.
    """
    moment_aggs = F.avg("value").alias("cell_mean"), F.var_pop("value").alias(
        "cell_variance"
    )
    bucket_stats = checkpoint(
        compute_bucket_stats(unpivot_numeric(df, columns), ["position"], *moment_aggs)
    )
    quartiles, moments = run_concurrently(
        df.sparkSession,
        [
            lambda: compute_column_quantiles(df, columns, QUARTILES, bucket_stats),
            _merge_moments(bucket_stats).collect,
        ],
    )
    rows = {name: (name, 0, *[None] * 7) for name in columns}
    bins = {}
    for position, n, mean, std, low, high in sorted(moments):
        name = columns[position]
        q1, median, q3 = map(quartiles[name].at, QUARTILES)
        rows[name] = (name, n, mean, std, low, q1, median, q3, high)
        if n:
            bins[name] = Bins.automatic(n, low, q1, q3, high)
    stats_schema = ", ".join(
        f"{name} double" for name in ("mean", "std", "min", "q1", "median", "q3", "max")
    )
    return (
        create_local_df(
            df.sparkSession,
            rows.values(),
            f"column_name string, n bigint, {stats_schema}",
        ),
        bins,
    )


def _merge_moments(bucket_stats: DataFrame) -> DataFrame:
    """Merge bucket moments into n, mean, sample std, min and max per ``position``. Exact for constant columns."""
    with_totals = bucket_stats.selectExpr(
        "*", "sum(_size * cell_mean) OVER (PARTITION BY position) AS total"
    )
    sum_squares_sql = "_size * (cell_variance + pow(cell_mean - total / n, 2))"
    pooled_stats = (
        with_totals.withColumn("n", F.sum("_size").over(Window.partitionBy("position")))
        .groupBy("position", "n")
        .agg(
            *map(
                F.expr,
                [
                    "max(total) AS total",
                    f"sum({sum_squares_sql}) AS squares",
                    "min(_lo) AS low",
                    "max(_hi) AS high",
                ],
            )
        )
    )
    stddev_sql = "sqrt(try_divide(if(low = high, 0, squares), n - 1))"
    return pooled_stats.selectExpr(
        "position", "n", "if(low = high, low, total / n)", stddev_sql, "low", "high"
    )
