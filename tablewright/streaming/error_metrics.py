"""Incrementally compute the price estimate's bias and RMSE by month and county from a stream of sales."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import is_calendar_date, recode
from tablewright.operators.joins import join_group_stats, checkpoint_with_stats
from tablewright.plans.vocabulary import COUNTIES, PARCEL_ID, SALE_DATE
from tablewright.session import run_concurrently
from tablewright.sources.catalog import PROPERTIES, SALES, read_table
from tablewright.sources.literal import create_local_df
from tablewright.sources.versions import VersionedFolder, get_output_folder
from tablewright.sources.workspace import cached
from tablewright.streaming.inbox import (
    FILES_PER_BATCH,
    read_file_stream,
    run_stream,
    deduplicate_stream,
)

log = logging.getLogger(__name__)

TOTALS_SCHEMA = (
    "month string, county string, n bigint, error_sum double, squared_error_sum double"
)


@dataclass(frozen=True)
class ErrorMonitor:
    """Maintains error totals and a quarantine table. Both record the batch ID, so replays are idempotent."""

    counties: DataFrame
    totals: VersionedFolder
    quarantine: VersionedFolder

    @classmethod
    def at(cls, output_dir: str, properties: DataFrame) -> "ErrorMonitor":
        """Create a monitor that stores its outputs in ``output_dir``."""
        spark = properties.sparkSession
        counties_df = properties.select(
            PARCEL_ID, recode("fips", COUNTIES, default="Unknown").alias("county")
        )
        partitioned_df = counties_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), PARCEL_ID
        )
        return cls(
            partitioned_df,
            *(
                get_output_folder(spark, output_dir, name)
                for name in ("error_totals", "quarantine")
            ),
        )

    def counties_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the county and sale count for each parcel in a micro-batch.

        While ``counties`` is cached it keeps its partitioning, so only the batch side is shuffled.
        """
        sale_counts_df = batch_df.groupBy(PARCEL_ID).agg(F.count("*").alias("n_sales"))
        return self.counties.join(
            sale_counts_df.hint("shuffle_hash"), PARCEL_ID, "right"
        )

    def add_batch(self, sales_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's valid sales to the monthly totals and quarantine the rest with a ``problem`` column."""
        with cached(sales_df) as batch_df, cached(
            self._judge(batch_df)
        ) as validated_df:
            # Streaming state is committed only when the batch is consumed, so replayed batches must be read too.
            log.info("batch %d: %d new sales", batch_id, validated_df.count())
            writes = [
                lambda: self._set_aside(validated_df, batch_id),
                lambda: self._add_to_totals(validated_df, batch_id),
            ]
            run_concurrently(sales_df.sparkSession, writes)

    def metrics(self) -> DataFrame:
        """Return the current sale count, mean error and RMSE by month and county."""
        totals_df = (
            self.totals.read()
            if self.totals.latest()
            else create_local_df(self.totals.spark, [], TOTALS_SCHEMA)
        )
        metric_exprs = [
            "error_sum / n AS mean_error",
            "sqrt(squared_error_sum / n) AS rmse",
        ]
        return totals_df.selectExpr("month", "county", "n", *metric_exprs)

    def quarantined(self) -> DataFrame:
        """Return the quarantined sales from all processed micro-batches."""
        return self.quarantine.read(*self.quarantine.history())

    def _judge(self, batch_df: DataFrame) -> DataFrame:
        counties_df = checkpoint_with_stats(
            self.counties_of(batch_df), group_size="n_sales"
        )
        reject_reason = (
            F.when(F.col("county").isNull(), "unknown parcel")
            .when(F.col("logerror").isNull(), "missing error")
            .when(~is_calendar_date(SALE_DATE), "invalid date")
        )
        return (
            join_group_stats(batch_df, counties_df, [PARCEL_ID], "left")
            .drop("n_sales")
            .withColumn("problem", reject_reason)
        )

    def _set_aside(self, validated_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_committed(self.quarantine, batch_id):
            self.quarantine.write(
                validated_df.where("problem IS NOT NULL").drop("county"),
                batch_id=batch_id,
            )

    def _add_to_totals(self, validated_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(self.totals, batch_id):
            return
        exprs = {
            "n": "1L",
            "error_sum": "logerror",
            "squared_error_sum": "logerror * logerror",
        }
        terms_df = validated_df.where("problem IS NULL").selectExpr(
            f"left({SALE_DATE}, 7) AS month",
            "county",
            *[f"{expr} AS {name}" for name, expr in exprs.items()],
        )
        if self.totals.latest():
            terms_df = terms_df.unionByName(self.totals.read())
        totals_df = terms_df.groupBy("month", "county").agg(
            *[F.sum(name).alias(name) for name in exprs]
        )
        self.totals.write(totals_df, batch_id=batch_id)


def track_error_metrics(
    sales_df: DataFrame,
    properties: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Run the sales stream, joined to the static properties table, and return the error metrics.

    Late-arriving sales update the month of their sale date.
    """
    monitor = ErrorMonitor.at(output_dir, properties)
    writer = deduplicate_stream(sales_df).writeStream.foreachBatch(monitor.add_batch)
    with cached(monitor.counties):
        run_stream(sales_df.sparkSession, writer, output_dir, "error_totals", every)
    return monitor.metrics()


def stream_error_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Monitor price estimate error by month and county as sales arrive in ``inbox``, quarantining invalid rows."""
    sales_df = read_file_stream(spark, inbox, SALES, files_per_batch)
    return track_error_metrics(
        sales_df, read_table(spark, data_dir, PROPERTIES), output_dir, every=every
    )


def _is_batch_committed(folder: VersionedFolder, batch_id: int) -> bool:
    latest_version = folder.latest()
    last_batch_id = latest_version.notes["batch_id"] if latest_version else -1
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{folder.path} is ahead of the stream, whose progress folder must have been lost"
        )
    return last_batch_id == batch_id


JOBS = [stream_error_metrics]
