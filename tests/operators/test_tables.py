"""Tests for selecting, renaming and casting columns, and for sorting and numbering rows."""

import random

import pytest

from tablewright.operators import ordering, tables
from tests.support import NAN, assert_rows, get_physical_plan


@pytest.mark.parametrize(
    "operator", [tables.select_columns, tables.drop_columns, tables.move_to_front]
)
def test_unknown_column_raises(table, operator):
    with pytest.raises(ValueError, match="typo"):
        operator(table("a int", [1]), ["a", "typo"])


def test_rename_by_position_or_by_name(table):
    df = table("a int, b int", [(1, 2)])
    assert tables.rename_columns(df, ["x.y", "z"]).first().asDict() == {
        "x.y": 1,
        "z": 2,
    }
    assert tables.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }
    with pytest.raises(ValueError, match="1 names for 2 columns"):
        tables.rename_columns(df, ["x"])


def test_columns_by_type(table):
    df = table(
        "id bigint, zone string, sold date, pool boolean, price decimal(9, 2), area float",
        [],
    )
    assert tables.get_categorical_columns(df) == ["zone"]
    assert tables.get_numeric_columns(df, ["id"]) == ["price", "area"]
    assert tables.get_numeric_columns(df, strict=False) == [
        "id",
        "sold",
        "pool",
        "price",
        "area",
    ]


def test_casts_truncate_and_preserve_missing_values(table):
    df = table(
        "x double, flag boolean, code int",
        [(2.9, True, 7), (-2.9, False, None), (NAN, None, 0)],
    )
    result = tables.cast_columns(df, {"x": "bigint", "flag": "int", "code": "string"})
    assert_rows(result, [(2, 1, "7"), (-2, 0, None), (None, None, "0")])


@pytest.mark.parametrize(
    ("descending", "ids"), [(False, [5, 2, 3, 1, 4]), (True, [2, 3, 5, 1, 4])]
)
def test_missing_values_sort_last_in_both_directions(table, descending, ids):
    df = table("id int, x double", [(4, NAN), (3, 9.0), (1, None), (5, -1.0), (2, 9.0)])
    assert [
        row.id
        for row in ordering.sort_rows(
            df, ["x"], descending=descending, keys=["id"]
        ).collect()
    ] == ids


def test_rows_are_numbered_across_partitions_without_a_global_window(table):
    rng = random.Random(1)
    rows = [(rng.choice([0, rng.randrange(1000)]), key) for key in range(3000)]
    sorted_df = (
        table("x int, id int", rows)
        .repartitionByRange(9, "x", "id")
        .sortWithinPartitions("x", "id")
    )
    numbered_df = ordering.add_row_numbers(sorted_df)
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), start=1)],
        ordered=True,
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
