"""Helpers for handling missing numeric values and parsing numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from paysieve.functions.sql import literal

# Capture groups: integer part, fractional part, exponent. Spark's built-in cast also accepts 'NaN', '1d' and hex.
_DECIMAL_PATTERN = literal(
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
_INTEGER_PATTERN = literal(r"\A *+[+-]?[0-9]++ *+\z")


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return when(~isnan(col_name), col(col_name))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def is_decimal(expr: str) -> str:
    """Return SQL that checks if a string is a decimal number that is finite as a double. Space padding is allowed."""
    return f"({expr} RLIKE {_DECIMAL_PATTERN} AND abs(try_cast({expr} AS double)) < double('inf'))"


def parse_integer(expr: str) -> str:
    """Return SQL that parses an integer string (no decimal point or exponent) as a bigint, or null if invalid."""
    return f"IF({expr} RLIKE {_INTEGER_PATTERN}, try_cast({expr} AS bigint), NULL)"


def parse_integral_decimal(expr: str) -> str:
    """Return SQL that parses an integral decimal string ('1500.0', '1.5e3') as a bigint, or null if invalid.

    The digits are checked directly for a fractional part, because a cast would round off a long fraction.
    """
    int_part, frac_part, exponent = (
        f"regexp_extract({expr}, {_DECIMAL_PATTERN}, {group})" for group in (1, 2, 3)
    )
    last_nonzero = f"length(trim(TRAILING '0' FROM {int_part} || {frac_part}))"
    return f"""coalesce({parse_integer(expr)}, CASE
        WHEN NOT {expr} RLIKE {_DECIMAL_PATTERN} THEN NULL
        WHEN {last_nonzero} = 0 THEN 0
        WHEN {last_nonzero} <= length({int_part}) + coalesce(try_cast({exponent} AS double), 0)
            THEN try_cast(try_cast({expr} AS decimal(38, 0)) AS bigint)
    END)"""
