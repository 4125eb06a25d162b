"""Skew-tolerant running sums and exact quantiles.

A window sorts each group in a single task, which fails when one card, endpoint or column accounts for
a large share of the rows. This module range-partitions the rows into evenly sized blocks regardless of
group boundaries. Each block is summed independently, then combined with the group's subtotals from other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from paysieve.sources.scratch import materialize


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the per-group running sum ``<column>_so_far`` (including the current row) and ``<column>_total``.

    ``order`` must be unique within each group, so aggregate ties first. ``value_cols`` must not contain nulls.
    Null grouping keys form their own group.
    """
    partitioned = df.repartitionByRange(*by, *order)
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    blocks = materialize(
        partitioned.withColumns(
            {"_group": struct(lit(0), *by), "_block": spark_partition_id()}
        )
    )

    block_window = Window.partitionBy("_group", "_block").orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = []
    for name in value_cols:
        sum_cols.append(
            (F.sum(name).over(running_window) + zeroifnull(f"_before_{name}")).alias(
                f"{name}_so_far"
            )
        )
        sum_cols.append(
            coalesce(f"_all_{name}", F.sum(name).over(full_window)).alias(
                f"{name}_total"
            )
        )
    cross_block_sums = broadcast(_sums_across_blocks(blocks, value_cols))
    return blocks.join(cross_block_sums, ["_group", "_block"], "left").select(
        *df.columns, *sum_cols
    )


def _sums_across_blocks(blocks: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Compute the sum over preceding blocks and the overall total for groups that span multiple blocks.

    Only a block's first and last groups can cross its boundaries, so there are at most two rows per block.
    """
    group_window = Window.partitionBy("_group").orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = blocks.groupBy("_group", "_block").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return block_totals.select(
        "_group",
        "_block",
        count("*").over(full_window).alias("_n_blocks"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(full_window).alias(f"_all_{name}") for name in value_cols),
    ).where("_n_blocks > 1")


def percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile, the value at rank ceil(n * percent / 100).

    Apply it to the ``running_sums`` of counts ordered by ascending value.
    """
    meets_rank = (col(count_col) > 0) & (
        100 * col(f"{count_col}_so_far") >= percent * col(f"{count_col}_total")
    )
    return F.min(when(meets_rank, col(value_col)))
