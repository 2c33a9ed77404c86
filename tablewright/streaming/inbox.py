"""Helpers for reading and deduplicating file streams and running streaming queries."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.scalars import column
from tablewright.functions.sql_text import can_be_nan
from tablewright.operators.missing import nan_to_null
from tablewright.session import is_local
from tablewright.sources.catalog import SCHEMAS
from tablewright.sources.files import join_path

# These jobs accept arbitrarily late data, so state never expires. Use RocksDB to keep it on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read Parquet files from ``folder`` as a stream, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows across all micro-batches, treating missing values (null or NaN) as equal.

    Streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so all duplicates of a
    row would go to one task. Deduplicating within each Arrow batch first reduces that skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # State store keys are compared bytewise, so add zero to normalize -0.0 to 0.0.
    normalized_columns = {
        field.name: column(field.name) + 0.0 for field in df.schema if can_be_nan(field)
    }
    normalized_df = nan_to_null(df).withColumns(normalized_columns)
    return normalized_df.mapInArrow(
        deduplicate_batches, normalized_df.schema
    ).dropDuplicates()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    every: str | None,
) -> None:
    """Run a streaming query, resuming from its checkpoint in ``output_dir``.

    By default, process all available data and return. With a trigger interval such as
    ``every="5 minutes"``, run until stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_state_store_defaults(spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=join_path(output_dir, f"{name}_progress")
        )
    query.awaitTermination()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config on start."""
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and local mode gains nothing from more partitions than cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
