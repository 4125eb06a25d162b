"""Vocabularies, unseen categories and fraud rates for string columns. Strings are always compared exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, zeroifnull

from paysieve.fields import LABEL, TIME
from paysieve.functions.sql import array_sql, literal
from paysieve.operators.ordered import running_sums
from paysieve.operators.packing import PackedTable, pack
from paysieve.operators.profiling import MAX_NULL_SHARE
from paysieve.sources.scratch import materialize


def count_categories(table: PackedTable, **aggregates: Column) -> DataFrame:
    """Count rows per ``column_name`` and ``category``, including null, with ``aggregates`` over passthrough columns."""
    counts = (
        table.text_cells()
        .groupBy("position", "value")
        .agg(
            count("*").alias("n_rows"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    names_sql = array_sql(map(literal, table.text), "string")
    return counts.selectExpr(
        f"{names_sql}[position] AS column_name",
        "value AS category",
        "n_rows",
        *aggregates,
    )


def _with_column_aggregates(counts: DataFrame, **aggregates: Column) -> DataFrame:
    """Join per-column aggregates onto the category counts. The broadcast side has one row per column."""
    counts = materialize(counts)
    column_stats = counts.groupBy("column_name").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return counts.join(broadcast(column_stats), "column_name")


def build_vocabularies(
    train: PackedTable, max_null_share: float = MAX_NULL_SHARE
) -> DataFrame:
    """Index each column's categories from 0 by descending count, then code point, skipping sparse columns.

    ``block_width`` is the column's cardinality. Ranking is distributed, so it scales to ID-like columns.
    """
    counts = count_categories(train).withColumns(
        {
            "n_null": F.expr("IF(category IS NULL, n_rows, 0)"),
            "n_categories": F.expr("int(category IS NOT NULL)"),
        }
    )
    ranked = running_sums(
        counts,
        ["column_name"],
        [desc("n_rows"), "category"],
        ["n_rows", "n_null", "n_categories"],
    )
    is_dense = col("n_null_total") / col("n_rows_total") <= max_null_share
    return ranked.where(is_dense & col("category").isNotNull()).selectExpr(
        "column_name",
        "category",
        "n_rows",
        "int(n_categories_so_far - 1) AS category_index",
        "int(n_categories_total) AS block_width",
    )


def find_unseen_categories(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return categories present in test but not in train, skipping columns that are too sparse in train."""
    train_counts = count_categories(pack(train, text=columns)).withColumnRenamed(
        "n_rows", "n_train"
    )
    test_counts = count_categories(
        pack(test, text=columns, keep=[TIME]), first_dt=F.min(TIME)
    )
    combined = (
        train_counts.unionByName(test_counts, allowMissingColumns=True)
        .groupBy("column_name", "category")
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_dt").alias("first_dt"),
        )
    )
    null_share = F.expr("sum(n_train) FILTER (WHERE category IS NULL) / sum(n_train)")
    combined = _with_column_aggregates(
        combined, test_rows=F.sum("n_rows"), null_share=null_share
    )
    is_unseen = col("category").isNotNull() & col("n_train").isNull()
    return combined.where(
        is_unseen & (zeroifnull("null_share") <= MAX_NULL_SHARE)
    ).selectExpr(
        "column_name",
        "category",
        "n_rows",
        "n_rows / test_rows AS row_share",
        "first_dt",
    )


def compute_fraud_rates(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the fraud rate per category, including null, and its ``lift`` over the overall rate."""
    counts = count_categories(
        pack(labelled, text=columns, keep=[LABEL]), n_fraud=count_if(col(LABEL) == 1)
    )
    return _with_column_aggregates(
        counts, overall_rate=F.sum("n_fraud") / F.sum("n_rows")
    ).selectExpr(
        *counts.columns,
        "n_fraud / n_rows AS fraud_rate",
        "try_divide(n_fraud / n_rows, overall_rate) AS lift",
    )
