"""Helpers for column names, types and ordering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import DataType, NumericType, StringType

from paysieve.fields import LABEL, clean_name
from paysieve.functions.sql import quoted


def map_cleaned_names(names: Sequence[str]) -> dict[str, str]:
    """Map each normalized column name to its original. Raises ``ValueError`` listing any names that collide."""
    name_counts = Counter(map(clean_name, names))
    colliding = [name for name in names if name_counts[clean_name(name)] > 1]
    if colliding:
        raise ValueError(f"column names collide after cleaning: {colliding}")
    return {clean_name(name): name for name in names}


def normalize_names(table: DataFrame) -> DataFrame:
    """Return the table with normalized column names."""
    normalized = list(map_cleaned_names(table.columns))
    return table if normalized == table.columns else table.toDF(*normalized)


def select_columns(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return table.selectExpr(*map(quoted, names))


def shared_columns(train: DataFrame, test: DataFrame) -> list[str]:
    """Return the column names common to both tables, sorted by code point."""
    return sorted(set(train.columns) & set(test.columns))


def align_schemas(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalize names and select the shared columns in the same order. Train keeps its label as the last column."""
    train, test = normalize_names(train), normalize_names(test)
    shared_cols = [name for name in shared_columns(train, test) if name != LABEL]
    label_cols = [LABEL] if LABEL in train.columns else []
    return select_columns(train, shared_cols + label_cols), select_columns(
        test, shared_cols
    )


def _columns_of_type(
    table: DataFrame, data_type: type[DataType], without: Sequence[str]
) -> list[str]:
    return sorted(
        f.name
        for f in table.schema.fields
        if isinstance(f.dataType, data_type) and f.name not in without
    )


def numeric_columns(table: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names, sorted by code point."""
    return _columns_of_type(table, NumericType, without)


def text_columns(table: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the string column names, sorted by code point."""
    return _columns_of_type(table, StringType, without)


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"the input lacks columns that the model needs: {missing}")


def with_optimizer_barrier(
    df: DataFrame, name: str, expression: Column | str | None = None
) -> DataFrame:
    """Ensure an expensive column is evaluated once per row, first defining it from ``expression`` if given.

    The optimizer inlines a column's expression into the filters and lambdas that reference it, which repeats
    the work of a parser or model. It does not inline through a generator, even a single-row one.
    """
    if expression is not None:
        df = df.withColumn(
            name, expr(expression) if isinstance(expression, str) else expression
        )
    return df.withColumn(name, explode(array(name)))
