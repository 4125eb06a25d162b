"""Deduplicate, rank and batch rows, and fill in missing keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, struct


def latest(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per group by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    other_cols = [name for name in rows.columns if name not in (*by, *order)]
    latest_rows = rows.groupBy(*by).agg(
        F.max(struct(*order, *other_cols)).alias("_last")
    )
    return latest_rows.select(*by, "_last.*").select(*rows.columns)


def top_n_per_group(
    rows: DataFrame, by: str, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task shuffles only its
    local top rows.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(by).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def fill_missing_keys(
    report: DataFrame, key: str, key_values: Sequence, zeros: Sequence[str]
) -> DataFrame:
    """Return one report row per listed key. Missing keys get 0 in the ``zeros`` columns and null elsewhere."""
    keys = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(key_values))).alias(key)
    )
    return keys.join(report, key, "left").fillna(0, subset=list(zeros))


def split_into_loads(
    rows: DataFrame, sequence_col: str, n_loads: int
) -> Iterator[DataFrame]:
    """Split a backlog into roughly equal loads that cover every row. ``sequence_col`` must be numeric and non-null."""
    bounds = sorted(
        set(
            rows.approxQuantile(
                sequence_col, [i / n_loads for i in range(1, n_loads)], 0.01
            )
        )
    )
    for bound in bounds:
        yield rows.where(col(sequence_col) <= bound)
        rows = rows.where(col(sequence_col) > bound)
    yield rows
