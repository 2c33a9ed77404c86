"""Exact quantiles for any number of rows and groups, without a global sort.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module instead
counts values in narrow buckets to locate the bucket containing each target rank. Later scans
process only those buckets, splitting the large ones and sorting the small ones. Counts are
partially aggregated before every shuffle, so skewed groups or values do not overload a task.
Most tables take two scans, and a trillion rows take three or four. Every scan must see the same
rows, so checkpoint any input that is nondeterministic or still changing.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.sql_text import quote_identifier, quote_identifiers
from tablewright.operators.joins import Pinned, join_group_stats, checkpoint_with_stats
from tablewright.operators.tables import unpivot_numeric, union_all

QUARTILES = (0.25, 0.5, 0.75)
FIVE_NUMBER_PROBABILITIES = (0.0, *QUARTILES, 1.0)

# Maximum bucket size to sort in a single task. Larger buckets are split into enough equal-width
# sub-buckets to stay well below this size for uniformly distributed values, up to MAX_PARTS.
SORTABLE_ROWS = 100_000
MAX_PARTS = 65_536
# Chunk size for matching a long list of probabilities against buckets.
PROBABILITY_CHUNK_SIZE = 32
# Buckets are 0.4% wide on a signed log scale, so the data's range need not be known. The logarithm of
# every positive finite double lies within 750 of zero, so the bucket ID is monotonic in the value.
INITIAL_BUCKET_SQL = (
    "coalesce(int(signum(value) * (750 + least(ln(abs(double(value))), 750)) * 256), 0)"
)


@dataclass(frozen=True)
class Quantiles:
    """A column's non-missing count and its values at the requested ranks."""

    n: int = 0
    by_rank: dict[int, float] = field(default_factory=dict)

    def at(self, probability: float) -> float | None:
        """Return the quantile interpolated at zero-based position ``probability * (n - 1)``, or None if empty."""
        if not self.n:
            return None
        position = probability * (self.n - 1)
        lower = self.by_rank[math.floor(position)]
        upper = self.by_rank[math.ceil(position)]
        return lower + (position - math.floor(position)) * (upper - lower)


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    bucket_stats: DataFrame | None = None,
) -> dict[str, Quantiles]:
    """Compute exact quantiles of several columns in shared scans, ignoring nulls and NaNs.

    Pass ``bucket_stats`` to skip the first scan if ``compute_bucket_stats`` has already run on the
    unpivoted columns.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"probabilities must lie from 0 to 1, got {probabilities}")

    def unpivot_subset(positions: Collection[int]) -> DataFrame:
        return unpivot_numeric(
            df,
            [
                name if position in positions else None
                for position, name in enumerate(columns)
            ],
        )

    positions_sql = _positions_sql(_candidate_probabilities_sql(probabilities))
    quantiles: dict[int, Quantiles] = {}
    order_stats = select_order_statistics(
        unpivot_numeric(df, columns),
        ["position"],
        positions_sql,
        unpivot_subset,
        bucket_stats,
    )
    for position, n, rank, value in order_stats.collect():
        quantiles.setdefault(position, Quantiles(n)).by_rank[rank] = value
    return {
        name: quantiles.get(position, Quantiles())
        for position, name in enumerate(columns)
    }


def compute_grouped_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float] | str
) -> DataFrame:
    """Compute exact quantiles of the non-null column ``value`` for each group.

    The result has one row per group with the keys, ``n`` and a ``quantiles`` array.
    ``probabilities`` is a list or a SQL array expression that may reference the group's ``n``.
    """
    positions_sql = _positions_sql(
        probabilities
        if isinstance(probabilities, str)
        else sql_text.double_array_literal(probabilities)
    )
    interpolation_sql = (
        "found[floor(x)] + (x - floor(x)) * (found[ceil(x)] - found[floor(x)])"
    )
    return (
        select_order_statistics(df, keys, positions_sql)
        .groupBy(*quote_identifiers(keys), "n")
        .agg(F.expr("map_from_entries(collect_list(struct(rank, value))) AS found"))
        .selectExpr(
            *quote_identifiers(keys),
            "n",
            f"transform({positions_sql}, x -> {interpolation_sql}) AS quantiles",
        )
    )


def compute_bucket_stats(
    df: DataFrame, keys: Sequence[str], *also: Column
) -> DataFrame:
    """Run the first scan: compute ``_size``, ``_lo``, ``_hi`` and the aggregates in ``also`` per group and bucket."""
    return _aggregate_buckets(_assign_buckets(df, keys), [*keys, "_cell"], *also)


def select_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    positions_sql: str,
    read_subset: Callable[[Collection], DataFrame] | None = None,
    bucket_stats: DataFrame | None = None,
) -> DataFrame:
    """Select order statistics of the non-null numeric column ``value`` in each group of ``keys``.

    ``positions_sql`` is a SQL array of zero-based sorted positions, and may reference the keys and
    the group size ``n``. The result has the keys, ``n``, ``rank`` and ``value`` for the floor and
    ceiling of each position. If the first key has low cardinality, ``read_subset`` can provide a
    cheaper source of rows for a subset of its values, letting later scans skip resolved groups.
    """
    metrics = {"fullest": F.expr("max(if(_lo < _hi, _size, NULL))")}
    if read_subset:
        metrics["unsettled"] = F.expr(
            f"collect_set(if(_lo < _hi, {quote_identifier(keys[0])}, NULL))"
        )
    buckets = _select_initial_buckets(
        compute_bucket_stats(df, keys) if bucket_stats is None else bucket_stats,
        keys,
        positions_sql,
    )
    resolved_buckets = []
    while True:
        checkpointed = checkpoint_with_stats(buckets, **metrics)
        resolved_buckets.append(checkpointed.rows.where("_lo = _hi"))
        if checkpointed.metrics["fullest"] is None:
            break
        buckets = _split_buckets(
            read_subset(checkpointed.metrics["unsettled"]) if read_subset else df,
            keys,
            checkpointed.where("_lo < _hi"),
        )
        if checkpointed.metrics["fullest"] <= SORTABLE_ROWS:
            resolved_buckets.append(buckets)
            break
    return union_all(resolved_buckets).selectExpr(
        *quote_identifiers(keys), "n", "explode(_ranks) AS rank", "_lo AS value"
    )


def _assign_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *quote_identifiers(keys), "value", f"{INITIAL_BUCKET_SQL} AS _cell"
    )


def _positions_sql(probabilities_sql: str) -> str:
    return f"transform({probabilities_sql}, p -> p * (n - 1))"


def _candidate_probabilities_sql(probabilities: Sequence[float]) -> str:
    """Build SQL for the probabilities to check against an initial bucket. Long lists are pruned by chunk."""
    sorted_probabilities = sorted(probabilities)
    if len(sorted_probabilities) <= PROBABILITY_CHUNK_SIZE:
        return sql_text.double_array_literal(sorted_probabilities)
    chunks = [
        sql_text.double_array_literal(chunk)
        for chunk in batched(sorted_probabilities, PROBABILITY_CHUNK_SIZE)
    ]
    overlap_sql = "element_at(run, -1) * (n - 1) > _below - 1 AND run[0] * (n - 1) < _below + _size"
    return f"flatten(filter(array({', '.join(chunks)}), run -> {overlap_sql}))"


def _select_initial_buckets(
    bucket_stats: DataFrame, keys: Sequence[str], positions_sql: str
) -> DataFrame:
    """Select the buckets containing a target rank. ``_below`` counts the group's values in preceding buckets."""
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy("_cell")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = bucket_stats.withColumns(
        {
            "n": F.sum("_size").over(unbounded_window),
            "_below": _count_preceding_values(window),
        }
    )
    candidates_sql = (
        f"filter({positions_sql}, x -> x > _below - 1 AND x < _below + _size)"
    )
    return _filter_buckets_by_rank(
        buckets,
        keys,
        f"array_distinct(flatten(transform({candidates_sql}, x -> array(floor(x), ceil(x)))))",
    )


def _split_buckets(df: DataFrame, keys: Sequence[str], buckets: Pinned) -> DataFrame:
    """Split each bucket by distinct value if it is small enough to sort, otherwise into equal-width sub-buckets."""
    width_sql = "(double(_hi) - double(_lo))"
    n_sub_buckets_sql = f"least({MAX_PARTS}, 100 * _size / {SORTABLE_ROWS})"
    sub_bucket_sql = f"if(_size <= {SORTABLE_ROWS} OR {width_sql} = 0, value, floor((double(value) - _lo) / {width_sql} * {n_sub_buckets_sql}))"
    matched_df = (
        join_group_stats(_assign_buckets(df, keys), buckets, [*keys, "_cell"])
        .where("value BETWEEN _lo AND _hi")
        .selectExpr(
            *quote_identifiers(keys),
            "_cell",
            "n",
            "_ranks",
            "value",
            "_below AS _start",
            f"{sub_bucket_sql} AS _part",
        )
    )
    window = Window.partitionBy(*quote_identifiers(keys), "_start").orderBy("_part")
    sub_buckets = _aggregate_buckets(
        matched_df, [*keys, "_cell", "n", "_ranks", "_start", "_part"]
    )
    sub_buckets = sub_buckets.withColumn(
        "_below", F.col("_start") + _count_preceding_values(window)
    )
    # Most sub-buckets contain a single row and can be pruned with a cheap predicate.
    return _filter_buckets_by_rank(
        sub_buckets.where("_size > 1 OR array_contains(_ranks, _below)"), keys, "_ranks"
    )


def _aggregate_buckets(
    rows: DataFrame, bucket_keys: Sequence[str], *also: Column
) -> DataFrame:
    base_aggs = ["count(*) AS _size", "min(value) AS _lo", "max(value) AS _hi"]
    return rows.groupBy(*quote_identifiers(bucket_keys)).agg(
        *map(F.expr, base_aggs), *also
    )


def _count_preceding_values(window: WindowSpec) -> Column:
    return F.sum("_size").over(window) - F.col("_size")


def _filter_buckets_by_rank(
    buckets: DataFrame, keys: Sequence[str], ranks_sql: str
) -> DataFrame:
    """Keep the buckets containing any rank in ``ranks_sql``, with the matching ranks in ``_ranks``."""
    bucket_ranks_sql = f"filter({ranks_sql}, r -> r >= _below AND r < _below + _size)"
    # Filter via explode: a predicate on the array would be pushed below the projection and build it twice.
    non_empty_ranks_sql = f"explode(filter(array({bucket_ranks_sql}), found -> size(found) > 0)) AS _ranks"
    return buckets.selectExpr(
        *quote_identifiers(keys),
        "_cell",
        "n",
        "_below",
        "_size",
        "_lo",
        "_hi",
        non_empty_ranks_sql,
    )
