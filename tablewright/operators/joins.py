"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tablewright.functions import sql_text
from tablewright.functions.scalars import column
from tablewright.functions.sql_text import quote_identifier, quote_identifiers
from tablewright.operators.sketches import find_heavy_hitters
from tablewright.operators.tables import move_to_front, make_temp_column_name
from tablewright.sources.literal import create_local_df
from tablewright.sources.workspace import checkpoint, estimate_size_bytes

# A key is hot if its rows exceed this fraction of an average task's rows. It is salted into buckets of that size.
HOT_KEY_LOAD_FACTOR = 0.5
# The smallest fraction of rows that a frequency sketch can resolve within its size limit.
MIN_SKETCH_FRACTION = 2e-5
SMALL_LOOKUP_BYTES = 2**20


@dataclass(frozen=True)
class Pinned:
    """A checkpointed DataFrame, with its size and any other metrics observed while it was written.

    For per-group aggregates, ``group_size`` may name the column that holds each group's row count.
    """

    rows: DataFrame
    size_in_bytes: int
    metrics: dict[str, Any]
    group_size: str | None = None
    grouped_rows: int = 0
    largest_group: int = 0

    def where(self, condition: str | Column) -> "Pinned":
        """Return a filtered copy. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.where(condition))


def checkpoint_with_stats(
    df: DataFrame, *, group_size: str | None = None, **metrics: Column
) -> Pinned:
    """Checkpoint ``df``, computing its size and the aggregates in ``metrics`` in the same pass."""
    fixed_row_bytes = 16 + 8 * len(df.columns)
    variable_size_exprs = [
        f"coalesce(bigint(octet_length(string({quote_identifier(field.name)}))), 0)"
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    size_metrics = {
        "size_in_bytes": F.expr(
            f"sum({fixed_row_bytes} + {sql_text.total(variable_size_exprs)})"
        )
    }
    if group_size:
        size_metrics |= {
            "grouped_rows": F.sum(column(group_size)),
            "largest_group": F.max(column(group_size)),
        }
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            *[metric.alias(name) for name, metric in (metrics | size_metrics).items()],
        )
    )
    observed_metrics = dict(observation.get)
    observed_sizes = {
        name: observed_metrics.pop(name, None) or 0 for name in size_metrics
    }
    return Pinned(
        checkpointed_df,
        metrics=observed_metrics,
        group_size=group_size,
        **observed_sizes,
    )


def join_group_stats(
    rows: DataFrame,
    group_stats: Pinned,
    keys: Sequence[str],
    how: str = "inner",
    *,
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Join per-group statistics to ``rows`` using a null-safe inner, left, semi or anti join.

    The statistics are broadcast if their measured size is within the session's broadcast threshold, which
    ``broadcast_bytes`` can raise when ``rows`` is expensive to shuffle. Otherwise both sides are shuffled,
    with hot keys salted. Detecting hot keys requires a scan of ``rows`` unless the statistics include group sizes.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    if threshold >= 0 and group_stats.size_in_bytes <= max(threshold, broadcast_bytes):
        return _join_on_keys(
            rows, F.broadcast(group_stats.rows), keys, how, match_nulls=True
        )
    hot_keys_df = (
        _get_hot_keys_from_counts(group_stats, keys)
        if group_stats.group_size
        else _estimate_hot_keys(rows, keys)
    )
    return _salted_join(
        rows, group_stats.rows, keys, how, hot_keys_df, match_nulls=True
    )


def skew_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    origin: DataFrame | Pinned | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``fact_df`` may be skewed towards a few keys.

    If Spark's size estimate lets it broadcast a side, no shuffle is needed and a regular join is used.
    Otherwise an extra scan of ``fact_df`` detects its hot keys. To avoid that scan, set ``origin`` to
    its checkpointed group sizes, or to a DataFrame it was selected from that is cheaper to scan.
    """
    broadcast_candidates = [fact_df, dimension_df] if how == "inner" else [dimension_df]
    if any(
        estimate_size_bytes(df) <= _get_broadcast_threshold(fact_df.sparkSession)
        for df in broadcast_candidates
    ):
        return _join_on_keys(fact_df, dimension_df, keys, how, match_nulls=False)
    if isinstance(origin, Pinned):
        hot_keys_df = _get_hot_keys_from_counts(origin, keys)
    else:
        hot_keys_df = _estimate_hot_keys(fact_df if origin is None else origin, keys)
    return _salted_join(
        fact_df, dimension_df, keys, how, hot_keys_df, match_nulls=False
    )


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Column
) -> DataFrame:
    """Keep all rows with the maximum ``order`` for their key. Rows with a null key or order are dropped."""
    return max_rows_and_group_sizes(df, keys, order)[0]


def max_rows_and_group_sizes(
    df: DataFrame, keys: Sequence[str], order: str | Column
) -> tuple[DataFrame, Pinned]:
    """Return the ``keep_max_per_key`` rows, plus per-key group sizes for handling skew in a later join of those rows.

    A ranking window would send all ties of a hot key to one task. Instead, the first scan computes each key's
    maximum and row count, and the join in the second scan uses the counts to decide which keys to salt.
    """
    with_order_df = df.withColumn("_order", column(order))
    non_null_keys_df = with_order_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in quote_identifiers(keys))
    )
    stats_df = non_null_keys_df.groupBy(*quote_identifiers(keys)).agg(
        F.max("_order").alias("_greatest"), F.count("*").alias("_rows")
    )
    group_stats = checkpoint_with_stats(stats_df, group_size="_rows")
    return (
        join_group_stats(non_null_keys_df, group_stats, keys)
        .where("_order >= _greatest")
        .drop("_order", "_greatest", "_rows"),
        group_stats,
    )


def filter_time_range(df: DataFrame, time_col: str, start: Any, end: Any) -> DataFrame:
    """Return the rows with ``start <= time_col < end``."""
    return df.where((column(time_col) >= start) & (column(time_col) < end))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, start: Any, end: Any
) -> DataFrame:
    """Return the latest rows per key with ``start <= time_col < end``. Ties and duplicates are kept."""
    return keep_max_per_key(filter_time_range(df, time_col, start, end), keys, time_col)


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each lookup table on its key in ``lookups``. Unmatched rows get nulls.

    A table is broadcast if its files are small. A larger one is joined with salting, since a single
    key value, or null, usually accounts for most rows.
    """
    enriched_df = df
    for join_key, lookup_df in lookups.items():
        if estimate_size_bytes(lookup_df) <= SMALL_LOOKUP_BYTES:
            enriched_df = enriched_df.join(F.broadcast(lookup_df), join_key, "left")
        else:
            enriched_df = skew_join(
                enriched_df, lookup_df, [join_key], "left", origin=df
            )
    return move_to_front(enriched_df, df.columns)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that share only the ``keys`` columns. With ``how="full"``, unmatched rows get nulls."""
    conflicting_cols = sorted(set(left.columns) & set(right.columns) - set(keys))
    if conflicting_cols:
        raise ValueError(f"both tables have the columns {conflicting_cols}")
    return left.join(right, list(keys), how)


def _hot_key_threshold(spark: SparkSession) -> float:
    return HOT_KEY_LOAD_FACTOR / int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hash_join_keys(like: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(
        *[column(key).try_cast(like.schema[key].dataType) for key in keys]
    )


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key detected by a frequency sketch, or None if there are none."""
    threshold = max(_hot_key_threshold(df.sparkSession), MIN_SKETCH_FRACTION)
    salt_counts = [
        (key_hash, math.ceil(fraction / threshold))
        for key_hash, fraction in find_heavy_hitters(
            df, _hash_join_keys(df, keys), threshold
        ).items()
    ]
    return (
        create_local_df(df.sparkSession, salt_counts, "_hot_key bigint, _salts int")
        if salt_counts
        else None
    )


def _get_hot_keys_from_counts(
    group_stats: Pinned, keys: Sequence[str]
) -> DataFrame | None:
    """Return the hash and salt count of each hot key based on known group sizes, or None if there are none."""
    threshold = max(
        _hot_key_threshold(group_stats.rows.sparkSession) * group_stats.grouped_rows, 1
    )
    if group_stats.largest_group <= threshold:
        return None
    group_size = column(group_stats.group_size)
    hot_groups = group_stats.rows.where(group_size > threshold).groupBy(
        _hash_join_keys(group_stats.rows, keys).alias("_hot_key")
    )
    return hot_groups.agg(
        F.ceil(F.max(group_size) / threshold).cast("int").alias("_salts")
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: DataFrame | None,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Join with hot keys salted on the left side, replicating only their matching rows on the right.

    A hot key fills at least a fixed fraction of a task, so there are at most a few per shuffle partition and
    the list is safe to broadcast. The salt is a hash of a row's numeric columns and input partition ID, which
    also distributes duplicate rows and is deterministic across task retries. The choice of hot keys affects
    only how the join is balanced, never its result.
    """
    if hot is None:
        return _join_on_keys(left, right, keys, how, match_nulls=match_nulls)
    hot_key_col, salt_count_col, salt_col = (
        make_temp_column_name(left, hint) for hint in ("hot_key", "salts", "salt")
    )
    numeric_cols = [
        column(field.name)
        for field in left.schema
        if isinstance(field.dataType, NumericType)
    ]
    is_hot = _hash_join_keys(left, keys) == F.col(hot_key_col)
    n_salts = F.coalesce(salt_count_col, F.lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot.toDF(hot_key_col, salt_count_col)), is_hot, "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(
            hot_key_col, salt_count_col
        )

    salted_left = add_salt(
        left,
        F.when(
            n_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *numeric_cols), n_salts)
        ).otherwise(0),
    )
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _join_on_keys(
        salted_left, replicated_right, [*keys, salt_col], how, match_nulls=match_nulls
    ).drop(salt_col)


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool,
) -> DataFrame:
    """Join on ``keys``, returning the left columns in their original order, then the right non-key columns."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"expected an inner, left, left_semi or left_anti join, got {how!r}"
        )
    right_key_aliases = {
        key: make_temp_column_name(left, f"twin_{index}")
        for index, key in enumerate(keys)
    }
    # A null-safe comparison doubles the join key, so it is used only for nullable keys.
    join_condition = " AND ".join(
        f"{quote_identifier(key)} {'<=>' if match_nulls and left.schema[key].nullable else '='} {alias}"
        for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), F.expr(join_condition), how
    ).drop(*right_key_aliases.values())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
