"""Pack document pieces into as few training sequences as possible, with an optimality check per partition.

Pieces are hashed into bounded partitions, and each is packed by best-fit decreasing. A lower bound from dual feasible
functions then either proves the partition's packing optimal or leaves an optimality gap. Partitions with a gap
reshuffle their partially filled sequences and repack those pieces. A new packing is kept only if it uses fewer
sequences.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from paysieve.llm.arrays import lengths_to_offsets
from paysieve.llm.documents import hash_partition_id, temp_column_name
from paysieve.sources.scratch import stage, workspace

_PLACEMENTS_SCHEMA = (
    "row long, length long, sequence_id long, offset long, part int, is_open boolean"
)
_MAX_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset. Ties are placed in input order."""
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    sizes = lengths.tolist()
    bins_by_free_space, free_space_mask = (
        defaultdict(list),
        0,
    )  # Bit r is set while some bin has remaining capacity r
    for item in (-lengths).argsort(kind="stable").tolist():
        size = sizes[item]
        bin_id = item
        free_space = capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function rescales items so that any set that fits in a bin still fits, so the rescaled total gives
    a lower bound. This tries the identity and the staircase functions of Fekete and Schepers, each composed with every
    Martello-Toth threshold: items below it are dropped, and items that leave less free space than it count as full bins.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    small_cutoffs = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity + 1 - small_cutoffs
    n_large = len(lengths) - lengths_to_offsets(counts)[large_cutoffs]
    best_bound = 0
    for steps in range(_MAX_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        rescaled = (
            np.where(remainder, quotient * capacity, sizes * steps) if steps else sizes
        )
        prefix_sums = lengths_to_offsets(rescaled * counts)
        best_bound = max(
            best_bound,
            int(
                (
                    n_large
                    - (prefix_sums[small_cutoffs] - prefix_sums[large_cutoffs])
                    // rescaled[-1]
                ).max()
            ),
        )
    return best_bound


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    """Repack whole sequences if that reduces their count. Mark unfilled ones as open unless the count is proven optimal."""
    items = items.sort_by("row")
    row_ids, lengths, sequence_ids, offsets = (
        items[name].to_numpy() for name in ("row", "length", "sequence_id", "offset")
    )
    new_bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets == 0):
        sequence_ids = row_ids[new_bin_ids]
        offsets = new_offsets
    bins = np.unique(sequence_ids, return_inverse=True)[1]
    bin_loads = np.bincount(bins, lengths)
    is_open = (bin_loads[bins] < capacity) & (
        len(bin_loads) > bin_count_lower_bound(lengths, capacity)
    )
    placements = {
        "row": row_ids,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
    return pa.table({**placements, "part": items["part"], "is_open": is_open})


def _repack(items: DataFrame, partition_id: Column, capacity: int) -> DataFrame:
    partitions = items.withColumn("part", partition_id).groupBy("part")
    return partitions.applyInArrow(
        lambda table: _pack_partition(table, capacity), _PLACEMENTS_SCHEMA
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    length_col: str = "length",
    partition_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Offsets start at 0 and leave no gaps.

    Every row is assigned once, including duplicates. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    Existing columns with either name are replaced. Exchanges stop early when one does not reduce the sequence count.
    """
    row_id_col = temp_column_name("row")
    with workspace(pieces.sparkSession) as materialize:
        # Materialize the generated row ids before anything depends on them, so they stay stable.
        indexed_df = materialize(
            pieces.withColumn(row_id_col, monotonically_increasing_id())
        )
        lengths_df = indexed_df.select(
            col(row_id_col).alias("row"), col(length_col).cast("long").alias("length")
        )
        singletons_df = lengths_df.withColumns(
            {"sequence_id": col("row"), "offset": lit(0).cast("long")}
        )
        completed_dfs = [singletons_df.where(col("length") == capacity)]
        pending_df = singletons_df.where(col("length").between(1, capacity - 1))
        n_pieces = n_sequences = pending_df.count()
        for exchange in range(max_exchanges + 1):
            n_partitions = max(math.ceil(n_pieces / partition_pieces), 1)
            packed_df = materialize(
                _repack(
                    pending_df,
                    hash_partition_id(n_partitions, "sequence_id", lit(exchange)),
                    capacity,
                )
            )
            completed_dfs.append(
                packed_df.where("NOT is_open").select(*singletons_df.columns)
            )
            pending_df, n_before = (
                packed_df.where("is_open").select(*singletons_df.columns),
                n_sequences,
            )
            n_after, n_sequences, n_pieces, n_open_partitions = packed_df.selectExpr(
                "count_if(offset = 0)",
                "count_if(offset = 0 AND is_open)",
                "count_if(is_open)",
                "count(DISTINCT if(is_open, part, NULL))",
            ).first()
            if n_open_partitions < 2 or n_after == n_before:
                break
        placements = reduce(DataFrame.union, completed_dfs, pending_df).select(
            col("row").alias(row_id_col), "sequence_id", "offset"
        )
        return stage(
            indexed_df.drop("sequence_id", "offset")
            .join(placements, row_id_col, "left")
            .drop(row_id_col)
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_and_split`` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
