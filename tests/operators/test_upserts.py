"""Tests for LatestRowsTable with late-arriving, repeated and interrupted upserts."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tablewright.operators.upserts import LatestRowsTable
from tablewright.sources.versions import VersionedFolder
from tests.support import assert_rows, get_physical_plan

SCHEMA = "note string, key int, day string"


@pytest.mark.parametrize("max_pending", [1, 2, 16])
def test_upsert_keeps_latest_day_and_breaks_ties_by_last_write(
    spark, table, tmp_path, max_pending
):
    target = LatestRowsTable(
        VersionedFolder(spark, tmp_path), ["key"], "day", max_pending
    )
    duplicates = [("twin", 3, "09"), ("twin", 3, "09")]
    for rows in [
        [("first", 1, "05"), ("replaced", 2, "05"), ("untouched", 4, "01")],
        [("old", 3, "02")],
        duplicates,
        duplicates,
        [("late", 1, "03"), ("corrected", 2, "05")],
    ]:
        target.upsert(table(SCHEMA, rows))
    assert_rows(
        target.read(),
        [
            ("first", 1, "05"),
            ("corrected", 2, "05"),
            *duplicates,
            ("untouched", 4, "01"),
        ],
    )


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    target = LatestRowsTable(VersionedFolder(spark, tmp_path), ["key"], "day")
    target.upsert(table(SCHEMA, [("kept", 1, "01")]))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stop'), 'lost') AS note", "1 AS key", "'02' AS day"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        target.upsert(failing_df)
    assert_rows(target.read(), [("kept", 1, "01")])
    target.upsert(table(SCHEMA, [("retried", 1, "02")]))
    assert_rows(target.read(), [("retried", 1, "02")])


def test_upsert_rewrites_only_affected_buckets_and_read_needs_no_join_or_shuffle(
    spark, table, tmp_path
):
    target = LatestRowsTable(VersionedFolder(spark, tmp_path), ["key"], "day")
    target.upsert(table(SCHEMA, [("old", key, "01") for key in range(100)]))
    target.upsert(
        table(SCHEMA, [("new", 5, "02"), ("no key", None, "02"), ("no day", 200, None)])
    )
    assert len(list(Path(target.folder.latest().path).glob("hash_bucket=*"))) == 1
    assert not re.search("Join|Exchange", get_physical_plan(target.read()))
    assert_rows(
        target.read(),
        [("new", 5, "02"), *(("old", key, "01") for key in range(100) if key != 5)],
    )


def test_crash_before_merge_loses_no_rows(spark, table, tmp_path, monkeypatch):
    target = LatestRowsTable(VersionedFolder(spark, tmp_path), ["key"], "day")
    target.upsert(table(SCHEMA, [("old", 1, "01"), ("old", 2, "01")]))
    with monkeypatch.context() as patch:
        patch.setattr(LatestRowsTable, "merge_pending", lambda _: None)
        target.upsert(table(SCHEMA, [("new", 1, "02")]))
    restarted = LatestRowsTable(VersionedFolder(spark, tmp_path), ["key"], "day")
    restarted.upsert(table(SCHEMA, [("new", 3, "02")]))
    assert_rows(
        restarted.read(), [("new", 1, "02"), ("old", 2, "01"), ("new", 3, "02")]
    )
