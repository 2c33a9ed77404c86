"""Incrementally profile the numeric columns of a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profiling import compute_column_moments
from tablewright.operators.tables import (
    lookup_name,
    get_numeric_columns,
    get_columns_except,
)
from tablewright.plans.vocabulary import PARCEL_ID
from tablewright.sources.catalog import PROPERTIES
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import get_output_folder
from tablewright.streaming.inbox import FILES_PER_BATCH, read_file_stream, run_stream


def track_column_profile(
    rows: DataFrame,
    output_dir: str,
    *,
    keys: Sequence[str] = (),
    every: str | None = None,
) -> DataFrame:
    """Run the stream, writing the full profile after each micro-batch, and return the latest profile.

    The state holds a few aggregates per column and is committed with the stream's offsets, so each
    row is counted exactly once.
    """
    spark = rows.sparkSession
    columns = get_numeric_columns(rows, keys)
    moments_df = compute_column_moments(rows, columns)
    profile_df = moments_df.select(
        lookup_name(columns).alias("column_name"),
        *get_columns_except(moments_df, ["position"]),
    )
    folder = get_output_folder(spark, output_dir, "column_profile")
    writer = profile_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: folder.write(batch_df)
    )
    run_stream(spark, writer, output_dir, "column_profile", every)
    if folder.latest() is None or folder.read().isEmpty():
        return create_local_df(
            spark,
            [(name, 0, 0, None, None, None, None) for name in columns],
            profile_df.schema.toDDL(),
        )
    return folder.read()


def stream_column_profile(
    spark: SparkSession,
    *,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update missing-value counts and statistics for each numeric column as property records arrive in ``inbox``."""
    properties_df = read_file_stream(spark, inbox, PROPERTIES, files_per_batch)
    return track_column_profile(
        properties_df, output_dir, keys=[PARCEL_ID], every=every
    )


JOBS = [stream_column_profile]
