"""Count duplicate fingerprints across a corpus and select a leader (the minimum claim) for each.

Texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its fingerprints and sends
one packed message per hash bucket to that bucket's reducer. Only fingerprints that occur more than once are
sent back. This avoids skew: even a fingerprint found in a third of the corpus is shuffled once per block, so
no reducer receives its individual occurrences.

A fingerprint is identified by its bucket plus 32 hash bits, so some collide: one in 7,000 with the smallest
blocks, and one in 200 with the largest. Counts can therefore be overestimated but never underestimated, and equal
fingerprints always get equal results. Callers use them for candidate generation only, never for final decisions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from paysieve.llm.arrays import (
    ddl_to_arrow_schema,
    from_blobs,
    lengths_to_offsets,
    find_runs,
    rows_to_table,
    to_blobs,
)
from paysieve.llm.documents import compute_num_blocks, hash_partition_id
from paysieve.llm.hashing import LOW_32_MASK, mix64

# A task needs about 15 times its block's size in memory.
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 128 << 20
_TEXT_BYTES_PER_MESSAGE = 64
_MESSAGES_SCHEMA = "bucket int, block int, slots binary, counts binary, leaders binary"


class Fingerprints(NamedTuple):
    """A row's fingerprint ``keys``, optional leader candidates (``claims``), and extra ``detail`` for ``judge``."""

    keys: np.ndarray
    claims: np.ndarray | None = None
    detail: object = None


@dataclass
class _SlotCounts:
    """Occurrence count and minimum claim per hash slot. ``leaders`` is empty if there are no claims."""

    slots: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray

    def take(self, rows: np.ndarray) -> _SlotCounts:
        return _SlotCounts(
            self.slots[rows],
            self.counts[rows],
            self.leaders[rows] if len(self.leaders) else self.leaders,
        )

    def summed(self) -> _SlotCounts:
        ordered = self.take(self.slots.argsort())
        run_starts, _ = find_runs(ordered.slots)
        counts = (
            np.add.reduceat(ordered.counts, run_starts, dtype=np.uint64)
            .clip(max=LOW_32_MASK)
            .astype(np.uint32)
        )
        leaders = (
            np.minimum.reduceat(ordered.leaders, run_starts)
            if len(self.leaders)
            else self.leaders
        )
        return _SlotCounts(ordered.slots[run_starts], counts, leaders)

    def find(self, slots: np.ndarray) -> np.ndarray:
        """Return the row index of each slot, or -1 if it is not found."""
        return (
            pc.index_in(pa.array(slots), pa.array(self.slots)).fill_null(-1).to_numpy()
        )

    def pack(self, buckets: np.ndarray, blocks: np.ndarray) -> pa.Table:
        """Serialize each run of entries with the same bucket and block into one message."""
        run_starts, run_lengths = find_runs(buckets.astype(np.int64) << 32 | blocks)
        offsets = lengths_to_offsets(run_lengths)
        return pa.table(
            {
                "bucket": buckets[run_starts].astype(np.int32),
                "block": blocks[run_starts].astype(np.int32),
                "slots": to_blobs(self.slots.astype(np.uint32), offsets),
                "counts": to_blobs(self.counts, offsets),
                "leaders": to_blobs(self.leaders, offsets.clip(max=len(self.leaders))),
            }
        )


def _unpack_messages(parcels: pa.Table) -> tuple[_SlotCounts, np.ndarray]:
    """Deserialize messages into slot counts and the block id of each entry."""
    low_bits, offsets = from_blobs(parcels["slots"], np.uint32)
    buckets, blocks = (
        parcels[name].to_numpy().repeat(np.diff(offsets))
        for name in ("bucket", "block")
    )
    counts = from_blobs(parcels["counts"], np.uint32)[0]
    leaders = from_blobs(parcels["leaders"], np.int64)[0]
    return (
        _SlotCounts(buckets.astype(np.uint64) << 32 | low_bits, counts, leaders),
        blocks,
    )


def _build_occurrences(
    fingerprints: Sequence[Fingerprints], n_buckets: int
) -> _SlotCounts:
    keys = mix64(np.concatenate([fp.keys for fp in fingerprints]))
    claims = np.concatenate(
        [
            np.empty(0, np.int64),
            *(fp.claims for fp in fingerprints if fp.claims is not None),
        ]
    )
    return _SlotCounts(
        ((keys >> 32) % np.uint64(n_buckets)) << 32 | keys & LOW_32_MASK,
        np.ones(len(keys), np.uint32),
        claims,
    )


def _find_duplicate_slots(parcels: pa.Table) -> pa.Table:
    entries, blocks = _unpack_messages(parcels)
    totals = entries.summed()
    duplicates = totals.take(totals.counts > 1)
    duplicate_indices = duplicates.find(entries.slots)
    replies = duplicates.take(duplicate_indices[duplicate_indices >= 0])
    return replies.pack(replies.slots >> 32, blocks[duplicate_indices >= 0])


def compute_block_size(total_bytes: int) -> int:
    """Scale the block size with the square root of the corpus size, to keep about ten fingerprints per message.

    This gives 4 MB for up to 270 GB of text, 8 MB for 1 TB, and 80 MB for 100 TB.
    """
    return min(
        max(math.isqrt(_TEXT_BYTES_PER_MESSAGE * total_bytes), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES,
    )


def judge_by_census(
    rows: DataFrame,
    fingerprint: Callable[[dict], Fingerprints],
    judge: Callable[[dict, Fingerprints, np.ndarray, np.ndarray], Iterable[tuple]],
    schema: str,
    block_bytes: int | None = None,
    weight: int = 1,
) -> DataFrame:
    """Call ``judge(row, fingerprints, counts, leaders)`` on each distinct row and return its tuples as a DataFrame.

    ``rows`` has a binary ``text`` column plus key columns. For each of a row's fingerprints, ``counts`` holds the
    corpus-wide count and ``leaders`` the minimum claim. The text is shuffled once. ``weight`` multiplies the text
    size when sizing blocks, for callers that generate more than one fingerprint per word.
    """
    weighted_bytes = weight * (rows.agg(F.sum(length("text"))).first()[0] or 0)
    n_blocks = compute_num_blocks(
        rows.sparkSession,
        weighted_bytes,
        block_bytes or compute_block_size(weighted_bytes),
    )
    output_schema = ddl_to_arrow_schema(schema)

    def count_block(block: pa.Table) -> pa.Table:
        slot_counts = _build_occurrences(
            [fingerprint(row) for row in block.to_pylist()], n_blocks
        ).summed()
        return slot_counts.pack(
            slot_counts.slots >> 32,
            np.full(len(slot_counts.slots), block["block"][0].as_py()),
        )

    def evaluate_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        block_rows = block.to_pylist()
        fingerprints = [fingerprint(row) for row in block_rows]
        occurrences = _build_occurrences(fingerprints, n_blocks)
        duplicates = _unpack_messages(replies)[0]
        duplicate_indices = duplicates.find(occurrences.slots)
        matched = (duplicate_indices >= 0).nonzero()[0]
        occurrences.counts[matched] = duplicates.counts[duplicate_indices[matched]]
        if len(duplicates.leaders):
            occurrences.leaders[matched] = duplicates.leaders[
                duplicate_indices[matched]
            ]
        offsets = lengths_to_offsets([len(fp.keys) for fp in fingerprints]).tolist()
        results = []
        for row, fp, start, end in zip(block_rows, fingerprints, offsets, offsets[1:]):
            results.extend(
                judge(
                    row,
                    fp,
                    occurrences.counts[start:end],
                    occurrences.leaders[start:end],
                )
            )
        return rows_to_table(results, output_schema)

    key_cols = [name for name in rows.columns if name != "text"]
    blocks = (
        rows.withColumn("block", hash_partition_id(n_blocks, *key_cols))
        .repartition("block")
        .distinct()
        .groupBy("block")
    )
    replies_df = (
        blocks.applyInArrow(count_block, _MESSAGES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_duplicate_slots, _MESSAGES_SCHEMA)
    )
    return blocks.cogroup(replies_df.groupBy("block")).applyInArrow(
        evaluate_block, schema
    )
