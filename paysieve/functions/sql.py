"""Helpers for building safely escaped Spark SQL fragments.

Expressions over hundreds of columns are built as SQL strings, which reach the JVM in one call. Building
them from ``Column`` objects takes thousands of calls and several seconds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[\w .,/+-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format a value as a SQL literal. Unsafe strings are hex-encoded to bypass escapes and ``${...}`` substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS string)"
        )
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"CAST('{value}' AS double)"
    return str(value)


def array_sql(expressions: Iterable[str], element_type: str) -> str:
    """Return SQL for an array of expressions. ``element_type`` is only used to type an empty array."""
    elements_sql = ", ".join(expressions)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS array<{element_type}>)"
    )


def isin_sql(expression: str, values: Iterable[str | int]) -> str:
    """Return a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{expression} IN ({values_sql})" if values_sql else "false"
