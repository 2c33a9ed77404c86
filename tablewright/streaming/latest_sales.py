"""Maintain each parcel's latest sale from a stream with late-arriving and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import filter_time_range
from tablewright.operators.missing import drop_missing, nan_to_null
from tablewright.operators.upserts import LatestRowsTable
from tablewright.plans.acquisition import get_year_bounds
from tablewright.plans.vocabulary import PARCEL_ID, SALE_DATE, STUDY_YEAR
from tablewright.sources.catalog import SALES
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import get_output_folder
from tablewright.streaming.inbox import FILES_PER_BATCH, read_file_stream, run_stream

BATCHES_PER_MERGE = 64


def get_latest_sales_table(spark: SparkSession, output_dir: str) -> LatestRowsTable:
    """Return the table that stores each parcel's distinct sales on its latest sale date."""
    folder = get_output_folder(spark, output_dir, "last_sale_days")
    return LatestRowsTable(
        folder, [PARCEL_ID], SALE_DATE, max_pending=BATCHES_PER_MERGE, accumulate=True
    )


def track_latest_sales(
    sales_df: DataFrame,
    output_dir: str,
    *,
    year: int = STUDY_YEAR,
    every: str | None = None,
) -> DataFrame:
    """Upsert the stream into the latest sales table and return one summary row per parcel.

    The table is the only state. Each micro-batch writes only its own rows. A merge runs periodically and
    after the final batch to drop rows with older sale dates. Replaying a batch is idempotent.
    """
    spark = sales_df.sparkSession
    table = get_latest_sales_table(sales_df.sparkSession, output_dir)
    year_df = filter_time_range(
        nan_to_null(drop_missing(sales_df, [PARCEL_ID])),
        SALE_DATE,
        *get_year_bounds(year),
    )
    writer = year_df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run_stream(spark, writer, output_dir, "last_sale_days", every)
    if table.folder.latest() is None:
        table.upsert(create_local_df(spark, [], year_df.schema.toDDL()))
    table.merge_pending()
    agg_exprs = [
        "count(*) AS n_sales",
        "min(logerror) AS min_logerror",
        "max(logerror) AS max_logerror",
    ]
    return table.read().groupBy(PARCEL_ID, SALE_DATE).agg(*map(F.expr, agg_exprs))


def stream_latest_sales(
    spark: SparkSession,
    *,
    inbox: str,
    output_dir: str,
    year: int = STUDY_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each parcel's latest sale of the year from the files that arrive in ``inbox``."""
    return track_latest_sales(
        read_file_stream(spark, inbox, SALES, files_per_batch),
        output_dir,
        year=year,
        every=every,
    )


JOBS = [stream_latest_sales]
