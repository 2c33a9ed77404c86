"""The cleaning rules on hand-made sales, with a row on each side of each threshold."""

import pytest
from pyspark.sql import Row

from tablewright.plans.cleaning import clean_extract

ORDINARY = {
    "transactiondate": "2017-03-09",
    "propertylandusedesc": "Single Family Residential",
    "assessed_value": 300_000.9,
    "logerror": 0.25,
    "finished_area": 1500.0,
    "lot_area": 6000.0,
    "bathroomcnt": 1.0,
    "bedroomcnt": 1.0,
    "roomcnt": 0.0,
    "hashottuborspa": 1.0,
    "poolcnt": 1.0,
    "airconditioningdesc": "Central",
    "heatingorsystemdesc": "Solar",
    "build_year": 1960.0,
    "taxdelinquencyyear": 3.0,
    "buildingqualitytypeid": 7.0,
    "latitude": 34_500_000.0,
    "longitude": -118_250_000.0,
    "fips": 6059.0,
    "regionidcity": 12,
    "regionidzip": 96_000.0,
}
TYPES = {str: "string", float: "double", int: "bigint"}
# Each stage of the funnel, with changes to an ordinary sale that just pass it and that just fail it.
RULES = {
    "located": ([{"latitude": 0.0}], [{"latitude": None}, {"longitude": None}]),
    "single_family": (
        [],
        [
            {"propertylandusedesc": "Single Family Residential "},
            {"propertylandusedesc": None},
        ],
    ),
    "complete": (
        [
            {"buildingqualitytypeid": None},
            {"airconditioningdesc": "Yes"},
            {"fips": 1.0},
        ],
        [
            {"regionidcity": None},
            {"airconditioningdesc": "Chilled Water"},
            {"transactiondate": "2017-xx-09"},
        ],
    ),
    "rooms": (
        [{"bathroomcnt": 1.0, "bedroomcnt": 1.0}],
        [{"bathroomcnt": 0.99}, {"bedroomcnt": 0.99}],
    ),
    "plausible": (
        [{"regionidzip": 99_999.0}, {"taxdelinquencyyear": 19.0}],
        [{"regionidzip": 100_000.0}, {"taxdelinquencyyear": 20.0}],
    ),
}
FENCED = ["bathroomcnt", "bedroomcnt", "finished_area", "lot_area", "assessed_value"]


@pytest.fixture
def clean(table):
    """Cleans one sale per dictionary of changes, with its place in the list as its parcel."""

    def run(changes: list[dict], extra_columns: int = 0):
        extras = {f"extra{number}": None for number in range(extra_columns)}
        kinds = {"parcelid": "bigint"} | {
            name: TYPES[type(value)] for name, value in ORDINARY.items()
        }
        schema = ", ".join(
            f"{name} {kind}"
            for name, kind in (kinds | dict.fromkeys(extras, "double")).items()
        )
        rows = [
            (parcel, *(ORDINARY | extras | change).values())
            for parcel, change in enumerate(changes)
        ]
        return clean_extract(table(schema, rows))

    return run


def kept(cleaning) -> list[int]:
    return sorted(row.parcelid for row in cleaning.table().collect())


def test_each_simple_rule_removes_only_its_own_rows(clean):
    passing = [change for passes, _ in RULES.values() for change in passes]
    cleaning = clean(
        passing + [change for _, fails in RULES.values() for change in fails]
    )
    assert kept(cleaning) == list(range(len(passing)))
    removed = {
        row.stage: row.rows_removed
        for row in cleaning.funnel().collect()
        if row.rows_removed
    }
    assert removed == {stage: len(fails) for stage, (_, fails) in RULES.items()}


def test_gaps_are_filled_and_columns_derived(clean):
    gaps = dict.fromkeys(
        ["hashottuborspa", "poolcnt", "heatingorsystemdesc", "taxdelinquencyyear"]
    )
    first = gaps | {
        "airconditioningdesc": None,
        "buildingqualitytypeid": None,
        "bathroomcnt": 1.5,
    }
    homes = clean(
        [
            first,
            {"airconditioningdesc": "Wall Unit", "bathroomcnt": 1.75, "fips": 6111.0},
        ]
    ).table()
    assert homes.orderBy("parcelid").collect() == [
        Row(
            0,
            300_000,
            0.25,
            1500,
            6000,
            1,
            1,
            1,
            0,
            0,
            0,
            "None",
            "Other",
            3,
            1960,
            0,
            -1.0,
        )
        + (34.5, -118.25, "Orange", 12, 96_000, 1, 0),
        Row(
            1,
            300_000,
            0.25,
            1500,
            6000,
            1,
            0,
            1,
            0,
            1,
            1,
            "Yes",
            "Solar",
            3,
            1960,
            3,
            7.0,
        )
        + (34.5, -118.25, "Ventura", 12, 96_000, 0, 1),
    ]


@pytest.mark.parametrize(("n_filled", "n_kept"), [(60, 80), (59, 100)])
def test_a_row_must_fill_three_quarters_of_the_columns_that_six_tenths_of_the_rows_fill(
    clean, n_filled, n_kept
):
    def filling(count: int) -> dict:
        return {f"extra{number}": 1.0 for number in range(count)}

    # With the month, 23 columns are always filled. Of 40 a row needs 30, and of 30 it needs 22.
    changes = (
        [filling(17)] * n_filled + [filling(7)] * (80 - n_filled) + [filling(6)] * 20
    )
    assert kept(clean(changes, extra_columns=17)) == list(range(n_kept))


def test_values_on_a_fence_stay_and_those_beyond_it_go(clean):
    # The quartiles are 400 and 600, which puts the fences at 100 and 900.
    inside = [
        dict.fromkeys(FENCED, value) for value in [400.0, 600.0] * 20 + [100.0, 900.0]
    ]
    beyond = [
        dict.fromkeys(FENCED, 500.0) | {name: value}
        for name in FENCED
        for value in (99.0, 901.0)
    ]
    assert kept(clean(inside + beyond)) == list(range(len(inside)))
