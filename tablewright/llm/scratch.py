"""Intermediate tables materialised in the cluster's shared storage, where they survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewright.sources import files
from tablewright.sources.workspace import make_temp_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 3 * 2**20
# Small row groups, with size checks starting at the first row, bound memory usage for rows of any size.
PARQUET_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Texts are expensive to shuffle, so an id list used to filter them is broadcast up to this measured size.
ID_LIST_BROADCAST_BYTES = 64 * 2**20

_tracked_scratch_tables: ContextVar[list["ScratchTable"]] = ContextVar("scratch tables")


class ScratchTable:
    """A DataFrame materialised as Parquet in a new temporary directory.

    Unlike a checkpoint, it supports column pruning, gives the planner accurate size statistics and frees
    upstream shuffle files immediately. ``metrics`` are aggregates observed during the write.
    """

    def __init__(
        self,
        df: DataFrame,
        purpose: str,
        options: Mapping[str, str] | None = None,
        **metrics: Column
    ):
        self._spark = df.sparkSession
        self._folder = make_temp_path(self._spark, purpose)
        _tracked_scratch_tables.get([]).append(self)
        observation = Observation()
        observed_df = (
            df.observe(
                observation, *[expr.alias(name) for name, expr in metrics.items()]
            )
            if metrics
            else df
        )
        with _override_conf(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            observed_df.write.options(**PARQUET_OPTIONS, **(options or {})).parquet(
                self._folder
            )
        self.rows: DataFrame = self._spark.read.schema(df.schema).parquet(self._folder)
        self.metrics: dict[str, Any] = {
            name: observation.get.get(name) for name in metrics
        }

    def discard(self) -> None:
        """Delete this table's directory. Its rows can no longer be read afterwards."""
        fs, path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(path, True)


def store_result(compute: Callable[[], DataFrame], purpose: str) -> ScratchTable:
    """Materialise the result of ``compute`` and delete the intermediate scratch tables it created."""
    created_tables, result = [], None
    token = _tracked_scratch_tables.set(created_tables)
    try:
        result = ScratchTable(compute(), purpose)
        return result
    finally:
        _tracked_scratch_tables.reset(token)
        for table in created_tables:
            if table is not result:
                table.discard()


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes for jobs run in this context, as the JVM and Python each hold a batch."""
    return _override_conf(spark, BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


def enable_small_batches(spark: SparkSession) -> None:
    """Apply the ``small_batches`` limit to the whole session, for results that are evaluated lazily."""
    spark.conf.set(BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. Only the thread that changed it restores it, so the original value survives."""
    original_value = spark.conf.get(name)
    if original_value.lower() == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
