"""Row-level column expressions. All of them run inside Spark's generated code."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import sql_text

# Unicode's White_Space characters and the four ASCII separators, as in Python's str.isspace.
WHITESPACE_ONLY_PATTERN = r"\A[\p{IsWhite_Space}\x1C-\x1F]++\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICRODEGREES_PER_DEGREE = 1_000_000


def column(name: str | Column) -> Column:
    """Reference a column by its literal name, even if it contains dots. A ``Column`` is returned unchanged."""
    return F.expr(sql_text.quote_identifier(name)) if isinstance(name, str) else name


def number(name: str) -> Column:
    """Cast the column to DOUBLE and replace NaN with null."""
    return F.expr(sql_text.number(name))


def recode(
    value: str | Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Replace codes using ``mapping``. Unmapped and null codes become ``default``."""
    source_col = column(value)
    case_expr = F.when(F.lit(False), F.lit(default))
    for code, replacement in mapping.items():
        case_expr = case_expr.when(source_col == code, F.lit(replacement))
    return case_expr.otherwise(F.lit(default))


def indicator(value: str | Column, level: Any) -> Column:
    """Return 1 if the value equals ``level`` and 0 otherwise, using null-safe equality."""
    return column(value).eqNullSafe(level).cast("int")


def extract_month(date: str | Column) -> Column:
    """Extract the month from a date, timestamp or ISO string. Return null unless characters 6 and 7 are digits."""
    digits = F.substring(column(date).cast("string"), 6, 2)
    return F.when(digits.rlike("[0-9]{2}"), digits.try_cast("int"))


def is_calendar_date(text: str | Column) -> Column:
    """Return true for a valid date in strict yyyy-MM-dd format, and false otherwise."""
    source_col = column(text)
    return source_col.try_cast("date").isNotNull() & source_col.rlike(ISO_DATE_PATTERN)


def whole_units(name: str) -> Column:
    """Truncate towards zero and clamp to the BIGINT range. Return null for null or NaN."""
    value = sql_text.number(name)
    return F.expr(f"if({value} < 0, ceil({value}), floor({value}))")


def has_half_unit(value: str | Column) -> Column:
    """Return 1 if the fractional part is exactly 0.5, null for null or NaN, and 0 otherwise."""
    source_col = column(value)
    return F.when(
        ~F.isnan(source_col), (F.pmod(source_col, F.lit(1)) == 0.5).cast("int")
    )


def in_degrees(microdegrees: str) -> Column:
    """Convert a coordinate from microdegrees to degrees."""
    return number(microdegrees) / MICRODEGREES_PER_DEGREE


def is_blank(text: str | Column) -> Column:
    """Return whether the text is non-empty and contains only whitespace, or null for null input."""
    return column(text).rlike(WHITESPACE_ONLY_PATTERN)
