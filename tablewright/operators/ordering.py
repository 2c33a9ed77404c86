"""Sort rows and assign global row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql_text
from tablewright.functions.scalars import column, number
from tablewright.sources.workspace import checkpoint

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
ROW_OFFSET_BITS = 33


def sort_rows(
    df: DataFrame,
    sort_cols: Sequence[str],
    *,
    descending: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sort with null and NaN last. Ties are broken by ``keys`` ascending, which also reduces partition skew."""

    def build_sort_expr(name: str) -> Column:
        value = number(name) if sql_text.can_be_nan(df.schema[name]) else column(name)
        return value.desc_nulls_last() if descending else value.asc_nulls_last()

    return df.orderBy(*map(build_sort_expr, sort_cols), *map(column, keys))


def head_rows(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in key order. Each task keeps only its local top ``n``."""
    return sort_rows(df, keys).limit(n)


def add_row_numbers(sorted_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Append 1-based row numbers to a sorted DataFrame, preserving its order.

    Rows are numbered within their partitions and checkpointed, so that the numbers cannot change
    when a task is retried. Only the per-partition row counts are collected to the driver.
    """
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_place, {ROW_OFFSET_BITS}))"
    partition_sizes = dict(
        indexed_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return indexed_df.withColumn(
        output_col, F.expr(f"{offset_sql} + (_place & {2**ROW_OFFSET_BITS - 1}L)")
    ).drop("_place")
