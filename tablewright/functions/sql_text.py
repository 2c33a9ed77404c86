"""Spark SQL string builders for expressions that are generated per column or per model term.

Sending one SQL string to the JVM is far cheaper than making hundreds of ``Column`` calls.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql.types import DoubleType, FloatType, StructField


def quote_identifier(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Apply ``quote_identifier`` to each name."""
    return [quote_identifier(name) for name in names]


def double(value: float | None) -> str:
    """Format ``value`` as a DOUBLE literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Encode a DOUBLE array as a single string, which Spark parses far faster than many numeric literals."""
    items = ["" if value is None else repr(float(value)) for value in values]
    return (
        f"try_cast(split('{' '.join(items)}', ' ') AS ARRAY<DOUBLE>)"
        if items
        else "CAST(array() AS ARRAY<DOUBLE>)"
    )


def number(name: str) -> str:
    """Return SQL that casts the column to DOUBLE and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(name)}), double(NULL))"


def can_be_nan(field: StructField) -> bool:
    """Return whether the column has a floating-point type."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_as_null(field: StructField) -> str:
    """Return SQL that replaces NaN with null, preserving the column's type."""
    name = quote_identifier(field.name)
    return (
        f"nanvl({name}, CAST(NULL AS {field.dataType.simpleString()}))"
        if can_be_nan(field)
        else name
    )


def is_present(field: StructField) -> str:
    """Return a predicate that excludes null and NaN. The null check supports predicate pushdown."""
    name = quote_identifier(field.name)
    return (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        if can_be_nan(field)
        else f"({name} IS NOT NULL)"
    )


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree, keeping nesting shallow even for thousands of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"
