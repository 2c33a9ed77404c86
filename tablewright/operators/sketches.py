"""Single-pass sketches with bounded error, for tables that are too expensive to profile exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.sql_text import quote_identifiers
from tablewright.operators.tables import lookup_name, unpivot_strings

# Merge sketches in two stages so that a single task does not read a sketch from every input partition.
PARTITIONS_PER_MERGE = 256
# 2^14 HyperLogLog registers give the distinct count a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> dict[str, tuple[int, list[float | None]]]:
    """Return each column's count n and its approximate quantiles.

    Each quantile is an observed value within ``rank_error * n`` of the target rank.

    No task merges more than ``PARTITIONS_PER_MERGE`` sketches. Each merged sketch is sampled at evenly
    spaced quantiles, and the samples are ranked together, weighted by the row count they represent.
    Sketching uses a third of the error budget and sampling uses half.
    """
    if not 0 < rank_error < 1:
        raise ValueError(
            f"rank_error must lie strictly between 0 and 1, got {rank_error}"
        )
    n_steps = math.ceil(1 / rank_error)
    midpoints = sql_text.double_array_literal(
        (step + 0.5) / n_steps for step in range(n_steps)
    )
    sketch_exprs = [
        f"struct(count({value}) AS size, percentile_approx({value}, {midpoints}, {3 * n_steps}) AS steps)"
        for value in map(sql_text.number, columns)
    ]
    samples_df = (
        _group_for_partial_merge(df.selectExpr(*quote_identifiers(columns)))
        .agg(F.expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .select(F.posexplode("sketches").alias("position", "sketch"))
        .select("position", "sketch.size", F.explode("sketch.steps").alias("value"))
    )
    column_window = Window.partitionBy("position")
    cdf = F.sum("size").over(column_window.orderBy("value")) / F.sum("size").over(
        column_window
    )
    estimates = [
        F.min(F.when(F.col("reached") >= probability, F.col("value")))
        for probability in probabilities
    ]
    quantiles_df = (
        samples_df.withColumn("reached", cdf)
        .groupBy("position")
        .agg(F.sum("size"), *estimates)
    )
    results = {
        position: (total_weight // n_steps, values)
        for position, total_weight, *values in quantiles_df.collect()
    }
    return {
        name: results.get(position, (0, [None] * len(probabilities)))
        for position, name in enumerate(columns)
    }


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return each column's frequent values, with its exact ``total`` and its ``approx_distinct`` count.

    Includes every value with a relative frequency of at least ``min_share`` and none below ``min_share - error``.
    ``approx_n`` is within ``error * total`` of the true count.
    """
    distinct_aggs = (
        F.hll_sketch_agg(F.xxhash64("value"), DISTINCT_SKETCH_BITS).alias("hashes"),
        F.hll_sketch_estimate(F.hll_union_agg("hashes")).alias("approx_distinct"),
    )
    frequent_df = _sketch_frequent_values(
        unpivot_strings(df, columns), min_share, error, also=[distinct_aggs]
    )
    return frequent_df.select(
        lookup_name(columns).alias("column_name"),
        "value",
        "total",
        "approx_n",
        "approx_distinct",
    )


def find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> dict:
    """Estimate the relative frequency of each value that occurs in at least ``min_share`` of the rows.

    Values with a frequency as low as ``min_share / 2`` may also be included.
    """
    unpivoted_df = df.select(F.posexplode(F.array(value)).alias("position", "value"))
    return dict(
        _sketch_frequent_values(unpivoted_df, min_share, min_share / 2)
        .selectExpr("value", "approx_n / total")
        .collect()
    )


def _sketch_frequent_values(
    unpivoted_df: DataFrame,
    min_share: float,
    error: float,
    also: Sequence[tuple[Column, Column]] = (),
) -> DataFrame:
    """Return one row per position and frequent value. ``also`` adds aggregates as (partial, final) pairs."""
    if not 0 < error < min_share:
        raise ValueError(
            f"error must lie between 0 and min_share, got {error} and {min_share}"
        )
    # A sketch tracking m items has a count error below 3 * total / m; size it to use half the error budget.
    max_tracked = math.ceil(6 / error)
    top_k = min(max_tracked, math.ceil(1 / (min_share - error)))
    partial_sketches = _group_for_partial_merge(unpivoted_df, "position").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(value, {max_tracked}) AS items"),
        *[partial_agg for partial_agg, _ in also],
    )
    merged_sketches = partial_sketches.groupBy("position").agg(
        F.sum("total").alias("total"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(items, {max_tracked}), {top_k}) AS top"
        ),
        *[final_agg for _, final_agg in also],
    )
    candidates_df = merged_sketches.selectExpr("*", "inline(top) AS (value, approx_n)")
    return candidates_df.where(
        F.col("approx_n") >= (min_share - error / 2) * F.col("total")
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    merge_group = F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)
    return df.withColumn("_merge_group", merge_group).groupBy(*keys, "_merge_group")
