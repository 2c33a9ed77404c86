"""Tests for column expressions and probability helpers."""

import datetime as dt
import math
import sys
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tablewright.functions import aggregates, scalars, sql_text
from tablewright.functions.probability import f_survival, t_critical
from tests import brute_force
from tests.support import NAN, assert_rows


def values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def test_recode_uses_default_for_unmapped_codes(table):
    codes = table("fips double", [6037.0, 9999.0, None, NAN])
    assert values(codes, scalars.recode("fips", {6037: "LA"})) == [
        "LA",
        None,
        None,
        None,
    ]
    assert values(codes, scalars.recode("fips", {6037: "LA"}, default="?")) == [
        "LA",
        "?",
        "?",
        "?",
    ]
    assert values(codes, scalars.recode("fips", {}, default=0)) == [0] * 4


def test_extract_month_from_strings_dates_and_timestamps(table):
    string_df = table(
        "day string",
        [
            "2017-06-30",
            "0000-00-00",
            "2017-6-30",
            "2017-1",
            "2017-+1-01",
            "2017-١٢",
            "",
            None,
        ],
    )
    assert values(string_df, scalars.extract_month("day")) == [
        6,
        0,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    typed_df = table(
        "day date, moment timestamp_ntz",
        [(dt.date(2017, 3, 1), dt.datetime(2017, 12, 31, 23))],
    )
    assert_rows(
        typed_df.select(scalars.extract_month("day"), scalars.extract_month("moment")),
        [(3, 12)],
    )


def test_is_calendar_date(table):
    valid = ["2016-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2017-02-29",
        "0000-01-01",
        "2017-1-01",
        "2017-01-01 ",
        "2017-01-01\n",
        "2017-01-01T00",
        "",
        None,
    ]
    assert (
        values(table("day string", valid + invalid), scalars.is_calendar_date("day"))
        == [True] * 4 + [False] * 8
    )


def test_whole_and_half_units(table):
    counts = table("baths double", [3.5, 3.0, 1.75, -1.5, NAN, None])
    result = counts.select(scalars.whole_units("baths"), scalars.has_half_unit("baths"))
    assert_rows(
        result,
        [(3, 1), (3, 0), (1, 0), (-1, 1), (None, None), (None, None)],
        ordered=True,
    )
    assert values(table("x double", [1e300, -1e300]), scalars.whole_units("x")) == [
        2**63 - 1,
        -(2**63),
    ]


def test_is_blank_matches_python_isspace_on_every_bmp_character(table):
    texts = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000] + [
        "",
        " x",
        "x\n",
        " \t" * 50_000,
    ]
    assert values(table("text string", [*texts, None]), scalars.is_blank("text")) == [
        *map(str.isspace, texts),
        None,
    ]


def test_double_literals_preserve_full_precision(spark):
    numbers = [
        0.1 + 0.2,
        -1e-300,
        5e-324,
        sys.float_info.max,
        math.inf,
        -math.inf,
        None,
    ]
    assert (
        spark.range(1).selectExpr(sql_text.double_array_literal(numbers)).first()[0]
        == numbers
    )


def test_constant_column_has_exactly_zero_variance(spark):
    constant_df = spark.range(0, 1000, 1, 7).selectExpr("0.1D + id * 0 AS x")
    x = F.col("x")
    stats_df = constant_df.agg(
        aggregates.mean(x), aggregates.sample_stddev(x), aggregates.sum_of_squares(x)
    )
    assert tuple(stats_df.first()) == (0.1, 0.0, 0.0)


@pytest.mark.parametrize("f_stat", [0.01, 0.9, 1.0, 1.1, 4.0, 60.0])
@pytest.mark.parametrize(
    "degrees", [(1, 1), (1, 2), (2, 7), (6, 5000), (179, 80_000), (365, 30)]
)
def test_f_survival_matches_numerical_integration(f_stat, degrees):
    assert f_survival(f_stat, *degrees) == pytest.approx(
        brute_force.f_tail(f_stat, *degrees), rel=1e-9, abs=0
    )


def test_f_survival_and_t_critical_match_normal_limits_at_large_degrees_of_freedom():
    assert f_survival(9.0, 1, 1e12) == pytest.approx(
        math.erfc(3 / math.sqrt(2)), rel=1e-9
    )
    assert t_critical(0.95, 1e12) == pytest.approx(
        NormalDist().inv_cdf(0.975), rel=1e-9
    )


def test_f_survival_and_t_critical_handle_boundary_values():
    assert (
        f_survival(0, 1, 5),
        f_survival(math.inf, 1, 5),
        f_survival(1e4, 1, 1e6),
    ) == (1, 0, 0)
    assert t_critical(0.95, 1) == pytest.approx(math.tan(0.475 * math.pi), rel=1e-12)
