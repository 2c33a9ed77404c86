"""Tests for join correctness and partition balance with skewed join keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators import joins
from tests.support import assert_rows


def test_latest_per_key_keeps_ties_and_ignores_other_years(table):
    latest_rows = [
        (1, "2017-06-01", "a"),
        (1, "2017-06-01", "b"),
        (1, "2017-06-01", "b"),
        (2, "2017-01-01", None),
    ]
    excluded_rows = [
        (1, "2017-01-01", "c"),
        (1, "2018-01-01", "d"),
        (None, "2017-07-01", "e"),
        (3, None, "f"),
    ]
    sales = table("key int, day string, note string", excluded_rows + latest_rows)
    assert_rows(
        joins.get_latest_per_key(sales, ["key"], "day", "2017-01-01", "2018-01-01"),
        latest_rows,
    )


def test_latest_per_key_supports_date_columns(table):
    sales = table(
        "day date, key int", [(dt.date(2017, month, 1), 1) for month in (3, 11, 7)]
    )
    result = joins.get_latest_per_key(
        sales, ["key"], "day", dt.date(2017, 1, 1), dt.date(2017, 11, 1)
    )
    assert_rows(result, [(dt.date(2017, 7, 1), 1)])


@pytest.mark.parametrize("limit", [0, joins.SMALL_LOOKUP_BYTES])
def test_join_lookups_preserves_unmatched_rows(
    table, monkeypatch, no_broadcasts, limit
):
    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", limit)
    df = table("id int, code int", [(1, 10), (2, 99), (3, None)])
    result = joins.join_lookups(
        df, {"code": table("code int, meaning string", [(10, "ten"), (11, "unused")])}
    )
    assert_rows(result, [(1, 10, "ten"), (2, 99, None), (3, None, None)])


def test_join_on_keys_respects_join_type_and_rejects_duplicate_columns(table):
    left = table("id int, a int", [(1, 10), (2, 20)])
    right = table("id int, b int", [(2, 200), (3, 300)])
    assert_rows(joins.join_on_keys(left, right, ["id"]), [(2, 20, 200)])
    assert_rows(
        joins.join_on_keys(left, right, ["id"], "full"),
        [(1, 10, None), (2, 20, 200), (3, None, 300)],
    )
    with pytest.raises(ValueError, match="both tables"):
        joins.join_on_keys(left, left, ["id"])


def test_group_stats_are_broadcast_only_when_measured_size_is_small(spark):
    df = spark.range(100).selectExpr("nullif(id, 0) AS key")
    for text_length, expect_broadcast in [(10, True), (200_000, False)]:
        group_stats = joins.checkpoint_with_stats(
            df.selectExpr(
                "key", f"repeat(string(coalesce(key, 0)), {text_length}) AS note"
            )
        )
        joined = joins.join_group_stats(df, group_stats, ["key"])
        assert (
            "strategy=broadcast" in joined._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
        assert joined.count() == 100


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_balances_partitions_and_matches_standard_join(
    spark, no_broadcasts, no_coalescing, how
):
    facts = spark.range(0, 60_000, 1, 64).selectExpr(
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END AS key"
    )
    dimension = spark.range(30_000).selectExpr("int(id) AS key", "id * 2 AS fact")
    joined = joins.skew_join(facts, dimension, ["key"], how)
    assert_rows(joined, facts.join(dimension, "key", how).collect())
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize("day", ["id % 7", "0"], ids=["many days", "one day"])
def test_latest_rows_for_hot_key_stay_balanced_after_downstream_join(
    spark, no_broadcasts, no_coalescing, day
):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        sales = spark.range(0, 70_000, 1, 4).selectExpr(
            "if(id % 10 = 0, 0, id) AS key", f"{day} AS day", "id AS price"
        )
        latest, group_sizes = joins.max_rows_and_group_sizes(sales, ["key"], "day")
        joined = joins.skew_join(
            latest,
            spark.range(70_000).selectExpr("id AS key"),
            ["key"],
            origin=group_sizes,
        )
        for df in (latest, joined):
            partition_stats = (
                df.groupBy(F.spark_partition_id())
                .agg(F.count_if(F.col("key") == 0).alias("hot"))
                .collect()
            )
            hot_key_counts = [row.hot for row in partition_stats]
            assert sum(hot_key_counts) == (7000 if day == "0" else 1000) and max(
                hot_key_counts
            ) < 0.3 * sum(hot_key_counts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
