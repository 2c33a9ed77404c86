"""Write dirty, multi-file copies of the source tables: nulls, NaN, negative keys, key skew and edge-case strings."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.catalog import LOOKUP_TABLES, PRIMARY_KEYS, SALES, SCHEMAS

# Synthetic edge-case strings and malformed dates for the tests.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\u3000\t",
    "\u200b",
    "null",
    "N/A",
    "007",
    ' a "quote" ',
    "a,b\\",
    "one\r\ntwo\nthree\r",
    "#é",
]
MALFORMED_DATES = [
    "",
    "2017-02-30",
    "2017-1",
    "2017-13-01",
    "2017-06-15 ",
    "2017-x1-01",
    "2017-9-9",
]
MALFORMED_DATES += ["0000-01-01", "0001-01-01"]
CORRUPTION_RATE = 0.01
FILES_PER_TABLE = 3


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name not in LOOKUP_TABLES:
            rows = [
                _corrupt_row(row, table.schema, PRIMARY_KEYS.get(name), rng)
                for row in rows
            ]
        if name == SALES:
            rows += [
                row | {"parcelid": rows[0]["parcelid"], "transactiondate": "2017-12-31"}
                for row in rows[::2]
            ]
            rows += rows[::20]
        rng.shuffle(rows)
        folder = target_dir / f"{name}.parquet"
        folder.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema),
                folder / f"{part}.parquet",
            )


def _corrupt_row(
    row: dict, schema: pa.Schema, primary_key: str | None, rng: random.Random
) -> dict:
    identifier = row[schema.names[0]]
    if identifier is not None and identifier % 7 == 0:
        row[schema.names[0]] = -identifier - 2**40
    for field in schema:
        draw = rng.random()
        if field.name == primary_key:
            continue
        if draw < CORRUPTION_RATE:
            row[field.name] = None
        elif draw < 2 * CORRUPTION_RATE and pa.types.is_floating(field.type):
            row[field.name] = math.nan
        elif draw < 8 * CORRUPTION_RATE and isinstance(row[field.name], str):
            row[field.name] = rng.choice(
                MALFORMED_DATES
                if field.name == "transactiondate"
                else EDGE_CASE_STRINGS
            )
    return row
