"""Assign segments to a stream of customers using a saved segmentation model."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.persistence import load_steps, save_steps
from tablewright.operators.sampling import TRAIN, filter_split, split_by_key
from tablewright.plans.segmentation import fit_segments, label_customers
from tablewright.plans.vocabulary import AGE_AND_INCOME_COLUMNS
from tablewright.sources.catalog import CUSTOMERS, read_table
from tablewright.sources.files import join_path
from tablewright.sources.versions import VersionedFolder, get_output_folder
from tablewright.streaming.inbox import FILES_PER_BATCH, read_file_stream, run_stream


def get_or_fit_segment_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> VersionedFolder:
    """Return the segment model's folder, fitting and saving a model on the training split if none exists."""
    folder = get_output_folder(spark, output_dir, "segment_model")
    if folder.latest() is None:
        customers_df = split_by_key(
            read_table(spark, data_dir, CUSTOMERS), "customer_id"
        )
        save_steps(folder, fit_segments(filter_split(customers_df, TRAIN)))
    return folder


def track_segments(
    customers_df: DataFrame,
    model: VersionedFolder,
    output_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Run the stream, appending segment labels to a Parquet table exactly once, and return that table."""
    spark = customers_df.sparkSession
    path = join_path(output_dir, "customer_segments")
    labelled_df = label_customers(
        customers_df.select("customer_id", *AGE_AND_INCOME_COLUMNS), *load_steps(model)
    )
    output_df = labelled_df.drop(*AGE_AND_INCOME_COLUMNS)
    run_stream(
        spark,
        output_df.writeStream.format("parquet").option("path", path),
        output_dir,
        "customer_segments",
        every,
    )
    return spark.read.schema(output_df.schema).parquet(path)


def stream_segment_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Assign segments to customers as they arrive in ``inbox``, reusing the saved model across restarts."""
    customers_df = read_file_stream(spark, inbox, CUSTOMERS, files_per_batch)
    return track_segments(
        customers_df,
        get_or_fit_segment_model(spark, data_dir, output_dir),
        output_dir,
        every=every,
    )


JOBS = [stream_segment_customers]
