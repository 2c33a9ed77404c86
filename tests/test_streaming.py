"""Tests that streaming results are consistent across restarts, late-arriving rows and replayed batches."""

import statistics
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tablewright.operators.persistence import load_steps
from tablewright.operators.upserts import LatestRowsTable
from tablewright.plans.segmentation import label_customers
from tablewright.sources.catalog import CUSTOMERS, SALES, SCHEMAS
from tablewright.sources.versions import get_output_folder
from tablewright.sources.workspace import cached
from tablewright.streaming.column_profile import track_column_profile
from tablewright.streaming.error_metrics import ErrorMonitor, track_error_metrics
from tablewright.streaming.inbox import read_file_stream
from tablewright.streaming.latest_sales import (
    get_latest_sales_table,
    stream_latest_sales,
)
from tablewright.streaming.segments import stream_segment_customers
from tests.support import NAN, assert_rows, with_read_counter, get_physical_plan


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(table, inbox):
    return (
        lambda schema, rows: table(schema, rows)
        .coalesce(1)
        .write.mode("append")
        .parquet(str(inbox))
    )


def fail_once_after(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch the method so its next call fails after writing its output, but before Spark commits the batch."""
    original = getattr(target_class, method_name)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.setattr(target_class, method_name, original)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(target_class, method_name, call_then_fail)


def test_latest_sales(spark, inbox, deliver, tmp_path, monkeypatch):
    def run_stream():
        return stream_latest_sales(
            spark, inbox=inbox, output_dir=tmp_path / "out", files_per_batch=1
        )

    assert run_stream().isEmpty()
    deliver(
        SCHEMAS[SALES],
        [(1, 0.0, "2017-05-01"), (2, NAN, "2017-03-01"), (3, 0.5, "2017-01-01")],
    )
    assert run_stream().count() == 3
    deliver(
        SCHEMAS[SALES],
        [(1, -0.0, "2017-05-01"), (1, 0.3, "2017-05-01"), (2, None, "2017-03-01")],
    )
    deliver(SCHEMAS[SALES], [(3, 0.7, "2017-02-01"), (None, 1.0, "2017-05-01")])
    deliver(
        SCHEMAS[SALES],
        [(1, 9.0, "2017-04-30"), (2, 9.0, "2018-01-01"), (3, 0.6, "2017-01-01")],
    )
    fail_once_after(monkeypatch, LatestRowsTable, "upsert")
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stream()
    expected = [
        (1, "2017-05-01", 2, 0.0, 0.3),
        (2, "2017-03-01", 1, None, None),
        (3, "2017-02-01", 1, 0.7, 0.7),
    ]
    assert_rows(run_stream(), expected)
    expected_state = [
        (1, 0.0, "2017-05-01"),
        (1, 0.3, "2017-05-01"),
        (2, None, "2017-03-01"),
        (3, 0.7, "2017-02-01"),
    ]
    assert_rows(get_latest_sales_table(spark, tmp_path / "out").read(), expected_state)


@pytest.mark.parametrize("large_roll", [False, True])
def test_error_metrics(
    spark, table, inbox, deliver, tmp_path, monkeypatch, request, large_roll
):
    if large_roll:
        request.getfixturevalue("no_broadcasts")
    properties = table("parcelid bigint, fips double", [(1, 6037.0), (2, NAN)])

    def run_stream():
        return track_error_metrics(
            read_file_stream(spark, inbox, SALES, 1), properties, tmp_path / "out"
        )

    deliver(
        SCHEMAS[SALES],
        [(1, 3.0, "2017-05-01"), (2, 1.0, "2018-02-28"), (9, 1.0, "2017-05-01")],
    )
    assert run_stream().count() == 2
    invalid_rows = [(1, NAN, "2017-05-02"), (1, 1.0, "2017-02-30")]
    deliver(
        SCHEMAS[SALES], [(1, 3.0, "2017-05-01"), (1, -4.0, "2017-05-31"), *invalid_rows]
    )
    fail_once_after(monkeypatch, ErrorMonitor, "add_batch")
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stream()
    deliver(SCHEMAS[SALES], [(1, -4.0, "2017-05-31")])
    assert_rows(
        run_stream(),
        [("2017-05", "LA", 2, -0.5, 12.5**0.5), ("2018-02", "Unknown", 1, 1, 1)],
    )
    quarantined_df = (
        ErrorMonitor.at(tmp_path / "out", properties)
        .quarantined()
        .select("parcelid", "problem")
    )
    assert_rows(
        quarantined_df,
        [(9, "unknown parcel"), (1, "missing error"), (1, "invalid date")],
    )


def test_batches_do_not_rescan_or_reshuffle_properties(
    spark, table, tmp_path, no_broadcasts
):
    properties, get_scan_count = with_read_counter(
        spark.range(1000).selectExpr("id AS parcelid", "6037D AS fips")
    )
    monitor = ErrorMonitor.at(tmp_path, properties)
    sales = table(SCHEMAS[SALES], [(1, 3.0, "2017-05-01")] * 2)
    with cached(monitor.counties):
        monitor.add_batch(sales, 0)
        counties = monitor.counties_of(sales)
        assert_rows(counties, [(1, "LA", 2)])
    assert get_scan_count() == 1
    assert (
        "Exchange" not in get_physical_plan(counties).partition("InMemoryTableScan")[0]
    )


def test_error_monitor_rejects_older_batch_id_after_checkpoint_loss(table, tmp_path):
    monitor = ErrorMonitor.at(
        tmp_path, table("parcelid bigint, fips double", [(1, 6037.0)])
    )
    sales = table(SCHEMAS[SALES], [(1, 3.0, "2017-05-01")])
    monitor.add_batch(sales, 5)
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        monitor.add_batch(sales, 0)


def test_column_profile(spark, inbox, deliver, tmp_path):
    schema = "id int, x double, constant int, empty int, text string"

    def run_stream():
        return track_column_profile(
            spark.readStream.schema(schema).parquet(str(inbox)),
            tmp_path / "out",
            keys=["id"],
        )

    deliver(schema, [(1, 1.0, 4, None, "a")])
    assert_rows(run_stream().where("column_name = 'x'"), [("x", 1, 0, 1, None, 1, 1)])
    deliver(
        schema,
        [(2, NAN, 4, None, "b"), (3, 2.0, 4, None, "c"), (4, 6.0, None, None, "d")],
    )
    x_profile = ("x", 3, 1, 3, statistics.stdev([1, 2, 6]), 1, 6)
    expected = [x_profile, ("constant", 3, 1, 4, 0, 4, 4), ("empty", 0, 4, *[None] * 4)]
    assert_rows(run_stream(), expected)
    assert_rows(run_stream(), expected)


def test_stream_keeps_running_with_trigger_interval(spark, inbox, deliver, tmp_path):
    stream = spark.readStream.schema("x int").parquet(str(inbox))
    output_folder = get_output_folder(spark, tmp_path, "column_profile")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            track_column_profile, stream, tmp_path, every="100 milliseconds"
        )
        try:
            for batch_number in (1, 2):
                deliver("x int", [batch_number])
                deadline = time.monotonic() + 120
                while len(list(output_folder.history())) < batch_number:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows(future.result().select("n", "mean"), [(2, 1.5)])


def test_customers_are_labelled_exactly_once_by_same_model(
    spark, table, tiny_dir, inbox, deliver, tmp_path
):
    first_batch = [(1, "Male", 20, 15, 1), (2, None, None, 50, 1)]
    second_batch = [(3, "", 70, 900, None)]
    deliver(SCHEMAS[CUSTOMERS], first_batch)
    stream_segment_customers(spark, tiny_dir, inbox=inbox, output_dir=tmp_path / "out")
    deliver(SCHEMAS[CUSTOMERS], second_batch)
    labels = stream_segment_customers(
        spark, tmp_path / "no tables here", inbox=inbox, output_dir=tmp_path / "out"
    )

    model = load_steps(get_output_folder(spark, tmp_path / "out", "segment_model"))
    expected_df = label_customers(
        table(SCHEMAS[CUSTOMERS], first_batch + second_batch), *model
    )
    assert_rows(labels, expected_df.select(labels.columns).collect())
    assert_rows(labels.where("customer_id = 2"), [(2, *[None] * 5)])
