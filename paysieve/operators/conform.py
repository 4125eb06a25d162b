"""Conform partial input records to complete, typed rows.

Missing and null fields are handled differently. An omitted field gets its catalog default; an explicit null
stays null and is imputed later by the model.

The JSON and CSV parsers emit the same compact format: ``sent`` holds the record's values, and ``places``
holds each requested field's 1-based position in ``sent`` (0 if missing). Only requested fields are
projected to columns, so scoring avoids the cost of the hundreds that the model never uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, when

from paysieve.fields import Catalog
from paysieve.functions.numbers import parse_integral_decimal
from paysieve.functions.sql import array_sql, isin_sql, literal, quoted
from paysieve.operators.columns import with_optimizer_barrier


def with_field_positions(
    df: DataFrame, names_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add ``places`` using ``names_col``, the field names parallel to ``sent``. Duplicates resolve to the first."""
    if any(not name or "," in name for name in fields):
        raise ValueError("a field name must not be empty or hold a comma")
    # Searching one short string is many times faster than searching an array of strings.
    names_csv = f"array_join(transform({names_col}, name -> IF({isin_sql('name', fields)}, name, '')), ',')"
    positions = f"transform({array_sql(map(literal, fields), 'string')}, name -> find_in_set(name, _listed))"
    return (
        with_optimizer_barrier(df, "_listed", names_csv)
        .withColumn("places", expr(positions))
        .drop("_listed")
    )


def _typed_values_sql(
    field_type: str, fields: Sequence[str], catalog: Catalog
) -> tuple[list[str], str]:
    """Return the requested fields of ``field_type`` and a SQL expression for the array of their values."""
    names_by_index = {
        i: name for i, name in enumerate(fields) if catalog[name].type == field_type
    }
    indexes = array_sql(map(str, names_by_index), "int")
    defaults = array_sql(
        (literal(catalog[name].default) for name in names_by_index.values()), field_type
    )
    # Positions past the end of a short CSV line yield null.
    raw_value = "get(sent, places[i] - 1)"
    value = f"try_cast({raw_value} AS {field_type})"
    if field_type == "bigint":
        value = f"coalesce({parse_integral_decimal(f'try_cast({raw_value} AS string)')}, {value})"
    return (
        list(names_by_index.values()),
        f"zip_with({indexes}, {defaults}, (i, absent) -> IF(places[i] = 0, absent, {value}))",
    )


def fill_missing_fields(
    parsed: DataFrame, fields: Sequence[str], catalog: Catalog, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and one typed column per requested field, using catalog defaults for missing fields."""
    df, field_exprs = with_optimizer_barrier(parsed, "places"), {}
    for field_type in sorted({catalog[name].type for name in fields}):
        names, values_sql = _typed_values_sql(field_type, fields, catalog)
        df = df.withColumn(f"_{field_type}", expr(values_sql))
        field_exprs |= {
            name: f"get(_{field_type}, {i})" for i, name in enumerate(names)
        }
    # Emit the fields through a generator so the optimizer does not inline them wherever the model uses them.
    struct_fields = ", ".join(
        f"{field_exprs[name]} AS {quoted(name)}" for name in fields
    )
    return df.selectExpr(
        *map(quoted, keep_cols), f"inline(array(struct({struct_fields})))"
    )


def rejection_reason(is_malformed: Column) -> Column:
    """Return 'malformed' for a malformed row, 'bad_field' if ``bad_fields`` is non-empty, and null otherwise."""
    return when(is_malformed, "malformed").when(size("bad_fields") > 0, "bad_field")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection reason."""
    return df.where(col("reason").isNull())


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason."""
    return df.where(col("reason").isNotNull())
