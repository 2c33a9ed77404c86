"""Tests for data profiling on small, edge-case and empty inputs."""

import pytest

from tablewright.operators import profiling, sketches
from tests.support import NAN, assert_rows


def test_count_duplicates_treats_missing_values_as_equal(table):
    df = table(
        "id int, copies int, x double",
        [(1, 1, None), (2, 1, NAN), (3, 1, None), (4, 1, 0.0), (5, 1, -0.0)],
    )
    assert_rows(profiling.duplicate_count(df, ["id"]), [(5, 3, False)])
    assert_rows(profiling.duplicate_count(df), [(5, 0, True)])


def test_profile_row_nulls_sorts_by_missing_count_descending(table):
    df = table(
        "id int, x double, text string", [(1, 1.0, ""), (2, NAN, None), (3, None, " ")]
    )
    assert_rows(
        profiling.row_nulls(df, ["id"]),
        [(2, 2, 100.0), (3, 1, 50.0), (1, 0, 0.0)],
        ordered=True,
    )


def test_describe_handles_single_value_constant_and_all_null_columns(table):
    df = table(
        "single double, constant double, empty int, text string",
        [(2.0, 0.1, None, "a"), (NAN, 0.1, None, "b")],
    )
    expected = [
        ("single", 1, 2, None, *[2] * 5),
        ("constant", 2, 0.1, 0, *[0.1] * 5),
        ("empty", 0, *[None] * 7),
    ]
    assert_rows(profiling.describe(df), expected, ordered=True)


def test_value_counts_assigns_same_rank_to_ties(table):
    df = table("value string", ["a", "a", "A", "A", "", None])
    assert_rows(
        profiling.value_counts(df),
        [("value", "a", 2, 1), ("value", "A", 2, 1), ("value", "", 1, 3)],
    )


def test_profile_table_without_string_columns(table):
    summary = profiling.profile_table(
        table("id int, x int", [(1, 5), (2, None)]), ["id"]
    )
    expected = [
        ("info", "x", "non_null", 1),
        ("column_nulls", "x", "num_rows_missing", 1),
        ("column_nulls", "x", "percent_rows_missing", 50),
        ("row_nulls", "*", "0", 1),
        ("row_nulls", "*", "1", 1),
        ("histogram", "x", "0", 1),
    ]
    assert_rows(summary.where("section != 'describe'"), expected)


def test_profile_table_without_numeric_columns(table):
    summary = profiling.profile_table(table("text string", ["a"]))
    assert {row.section for row in summary.collect()} == {
        "info",
        "column_nulls",
        "row_nulls",
        "value_counts",
    }


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, no_coalescing
):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", 2)
    text_expr = "CASE WHEN id % 1000 < 5 THEN '' WHEN id % 10000 BETWEEN 10 AND 48 THEN 'rare' ELSE string(id) END AS text"
    [row] = sketches.find_frequent_values(
        spark.range(0, 400_000, 1, 5).selectExpr(text_expr), ["text"]
    ).collect()
    assert (row.value, row.total) == ("", 400_000)
    assert abs(row.approx_n - 2000) <= 400
    assert abs(row.approx_distinct - 396_442) <= 0.05 * 396_442


def test_approx_quantiles_stay_within_rank_error_after_many_merges(
    spark, monkeypatch, no_coalescing
):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", 7)
    df = spark.range(0, 300_000, 1, 60).selectExpr(
        "id", "id * 7919 % 300000 AS shuffled"
    )
    for n, values in sketches.approx_quantiles(
        df, df.columns, [0, 0.01, 0.5, 0.99, 1]
    ).values():
        assert n == 300_000
        assert values == pytest.approx([0, 3000, 150_000, 297_000, 299_999], abs=300)
