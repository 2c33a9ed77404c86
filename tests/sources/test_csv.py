"""Tests that CSV round trips preserve special characters and precision, and that schema inference uses all rows."""

import csv
import random
import sys

import pytest

from tablewright.sources.csv_files import read_csv, read_written_csv, write_csv
from tests.support import NAN


def round_trip(df, folder) -> list[tuple]:
    write_csv(df, folder / "out")
    return [
        tuple(row)
        for row in read_written_csv(
            df.sparkSession, [str(folder / "out")], df.schema
        ).collect()
    ]


def test_round_trip_preserves_arbitrary_strings(table, tmp_path):
    # Synthetic fragments chosen to stress quoting, escaping and encoding.
    fragments = [
        *"\"',\\\n\r\t #aé\u3000\ufeff\x00\x1c \x85😀",
        "\r\n",
        "null",
        "N/A",
        "007",
    ]
    rng = random.Random(2)

    def make_random_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    rows = [
        (make_random_string(), key, make_random_string()) for key in range(5000)
    ] + [("x" * 200_000, 5000, None)]
    result = round_trip(table("first string, key int, last string", rows), tmp_path)
    assert sorted(result, key=lambda row: row[1]) == [
        (first or None, key, last or None) for first, key, last in rows
    ]

    stdlib_rows = []
    csv.field_size_limit(10**6)
    for file in (tmp_path / "out").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            stdlib_rows += [
                (row["first"], int(row["key"]), row["last"])
                for row in csv.DictReader(lines)
            ]
    assert sorted(stdlib_rows, key=lambda row: row[1]) == [
        (first, key, last or "") for first, key, last in rows
    ]


def test_round_trip_preserves_numeric_precision_and_converts_nan_to_null(
    table, tmp_path
):
    rows = [
        (-(2**63), 0.1 + 0.2),
        (1, 60371000001000.5),
        (2, 5e-324),
        (2**63 - 1, sys.float_info.max),
    ]
    assert set(
        round_trip(table("a bigint, b double", [*rows, (None, NAN)]), tmp_path)
    ) == {*rows, (None, None)}


def test_round_trip_preserves_null_rows_in_single_column_table(table, tmp_path):
    assert round_trip(
        table("a double", [1.0, None, NAN, 2.0]).coalesce(1), tmp_path
    ) == [(1,), (None,), (None,), (2,)]


def test_write_csv_uses_standard_dialect(table, tmp_path):
    write_csv(
        table(
            "a string, b string, c int", [('say "hi", \\', "", None)] * 2
        ).repartition(2),
        tmp_path / "out",
    )
    contents = {file.read_text() for file in (tmp_path / "out").glob("*.csv")}
    assert contents <= {
        "a,b,c\n" + '"say ""hi"", \\",,\n' * n_rows for n_rows in range(3)
    }


def test_schema_is_inferred_from_every_row_of_every_file(spark, tmp_path):
    header = "whole,late.fraction,late text,day,huge,empty"
    (tmp_path / "a.csv").write_text(f"{header}\n" + "1,1,1,2017-01-01,1,\n" * 3000)
    (tmp_path / "b.csv").write_bytes(
        f"{header}\r\n-5000000000,1.5e3,1d,2017-01-02,{2**70},\r\n".encode()
    )
    df = read_csv(spark, tmp_path)
    assert df.dtypes == list(
        zip(
            header.split(","),
            ["bigint", "double", "string", "string", "double", "string"],
        )
    )
    assert df.count() == 3001
    assert tuple(df.orderBy("whole").first()) == (
        -5_000_000_000,
        1500.0,
        "1d",
        "2017-01-02",
        2.0**70,
        None,
    )


def test_malformed_row_raises_instead_of_becoming_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\noops\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, tmp_path, "x int").collect()


def test_column_order_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, tmp_path, "x int, y int").collect()


@pytest.mark.parametrize(
    ("lines", "rows"), [("", []), ("1,,007\n", [(1, None, "007")])]
)
def test_schema_hints_supply_types_that_cannot_be_inferred(
    spark, tmp_path, lines, rows
):
    (tmp_path / "part.csv").write_text(f"id,width,code\n{lines}")
    hints = {"id": "bigint", "width": "double", "code": "string"}
    df = read_csv(spark, tmp_path / "part.csv", hints=hints)
    assert dict(df.dtypes) == hints and [*map(tuple, df.collect())] == rows
