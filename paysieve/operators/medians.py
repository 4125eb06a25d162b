"""Exact medians of many columns at once, without sorting or shuffling their values.

A histogram of each column locates the bucket containing its median. If that bucket has multiple distinct values, the
next pass refines only that bucket. Only bucket counts are shuffled, and their number does not grow with the row count.
Counts and codes converge in one pass, amounts and timestamps in two, and arbitrary doubles in at most four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    floor,
    isnull,
    lit,
    ln,
    signum,
    when,
)

from paysieve.functions.numbers import nan_to_null
from paysieve.operators.packing import PackedTable
from paysieve.operators.profiling import MAX_NULL_SHARE
from paysieve.sources.tables import create_small_df

# Relative width of the initial log-scale buckets; fewer than 300,000 cover the full range of doubles.
_INITIAL_BUCKET_WIDTH = 0.01
_REFINEMENT_BUCKETS = 1 << 16


def medians(table: PackedTable, max_null_share: float = MAX_NULL_SHARE) -> DataFrame:
    """Return ``n_rows``, ``n_values`` and the exact lower median of each numeric column within ``max_null_share``.

    Null and NaN are ignored, and a column with no values gets 0. Runs eagerly, collecting one row per column on
    each pass. The result does not depend on partitioning.
    """
    initial = {
        table.numeric[row.position]: row
        for row in _initial_median_buckets(table).collect()
    }
    dense_cols = {
        name: row
        for name, row in initial.items()
        if row.n_null / row.n_rows <= max_null_share
    }
    brackets = {name: row for name, row in dense_cols.items() if row.n_values}
    while unconverged := {
        name: row for name, row in brackets.items() if row.low < row.high
    }:
        brackets |= _finer_brackets(table, unconverged)
    # Normalize -0.0 to 0.0, since the two compare equal in any ordering.
    median_by_col = {name: row.low or 0.0 for name, row in brackets.items()}
    stats = [
        (name, row.n_rows, row.n_values, median_by_col.get(name, 0.0))
        for name, row in dense_cols.items()
    ]
    return create_small_df(
        table.rows.sparkSession,
        stats if initial else [(name, 0, 0, 0.0) for name in table.numeric],
        "column_name string, n_rows bigint, n_values bigint, median_value double",
    )


def _histograms(cells: DataFrame, *bucket: Column | str) -> DataFrame:
    """Return count ``n``, bounds ``low`` and ``high``, and preceding count ``n_below`` per ``position`` and bucket.

    NaN and null sort last.
    """
    buckets = cells.groupBy("position", *bucket).agg(
        F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    window = Window.partitionBy("position").orderBy(asc_nulls_last("low"))
    return buckets.withColumn("n_below", F.sum("n").over(window) - col("n"))


def _find_rank_buckets(histograms: DataFrame, rank: Column) -> DataFrame:
    """Return each column's *bracket*: the bucket containing the given rank, with ``rank`` made relative to it."""
    return histograms.withColumn("rank", rank - col("n_below")).where(
        "rank BETWEEN 1 AND n"
    )


def _initial_median_buckets(table: PackedTable) -> DataFrame:
    """Return each column's log-scale median bracket, with its ``n_rows``, ``n_null`` and ``n_values``."""

    def count_per_column(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0)).over(
            Window.partitionBy("position")
        )

    histograms = _histograms(
        table.number_counts(),
        signum("value"),
        floor(ln(F.abs("value")) / _INITIAL_BUCKET_WIDTH),
    )
    conditions = {
        "n_rows": lit(True),
        "n_null": isnull("low"),
        "n_values": nan_to_null("low").isNotNull(),
    }
    with_totals = histograms.withColumns(
        {name: count_per_column(condition) for name, condition in conditions.items()}
    )
    return _find_rank_buckets(with_totals, expr("greatest((n_values + 1) div 2, 1)"))


def _finer_brackets(table: PackedTable, brackets: dict[str, Row]) -> dict[str, Row]:
    """Refine each column's bracket using equal-width buckets.

    The endpoints always fall in different buckets, so every pass narrows the bracket.
    """
    bounds = create_small_df(
        table.rows.sparkSession,
        [
            (position, row.low, row.high, row.rank)
            for position, row in enumerate(brackets.values())
        ],
        "position int, bottom double, top double, rank bigint",
    )
    cells = (
        table.cells_of(list(brackets))
        .join(broadcast(bounds), "position")
        .where("value BETWEEN bottom AND top")
    )
    bucket = expr(f"floor((value - bottom) / (top - bottom) * {_REFINEMENT_BUCKETS})")
    histograms = _histograms(cells.withColumn("n", lit(1)), "rank", bucket)
    refined = sorted(
        _find_rank_buckets(histograms, col("rank")).collect(),
        key=lambda row: row.position,
    )
    return dict(zip(brackets, refined, strict=True))
