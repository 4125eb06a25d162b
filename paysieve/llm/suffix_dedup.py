"""Exact substring deduplication using suffix arrays over size-bounded shards.

A *window* is ``min_bytes`` bytes of one document. It is a duplicate if an equal window starts earlier: in a document
with a lower id, or at a lower offset in the same document. Equal windows must end up in the same suffix array, so:

1. Each window has an anchor, its minimizer, which equal windows share. A global frequency count finds the anchors
   that occur more than once. Windows with any other anchor are unique and are filtered out.
2. Each anchor is assigned a *leader*, one text segment that contains it. Consecutive windows with the same leader
   form a *passage*. Identical passages are aggregated before the shuffle, so extra copies add no shuffled text.
3. Passages are sharded by leader, and each shard's suffix array makes equal windows adjacent.

A skewed leader with too much text for one shard is split into parts. Windows not found to be duplicates within their
part are reprocessed as their own anchors. A segment has a bounded number of windows, so every further pass
shrinks the remaining input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from paysieve.llm.arrays import (
    iter_slices_by_bytes,
    mark_run_starts,
    from_blobs,
    find_runs_from_mask,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_blobs,
)
from paysieve.llm.census import Fingerprints, judge_by_census
from paysieve.llm.documents import (
    KEY,
    attach,
    compute_num_blocks,
    hash_partition_id,
    select_keyed_texts,
    temp_column_name,
    text_or_empty,
)
from paysieve.llm.hashing import hash_ngrams, find_minimizers, mix64
from paysieve.llm.suffix_array import build_suffix_array
from paysieve.sources.scratch import Stage, stage, workspace

_POSITION_KEY = (*KEY, "start")
_PASSAGES_SCHEMA = "doc long, variant long, start long, end long, leader long, has_twins boolean, digest binary, text binary"
_CLASSIFIED_SPANS_SCHEMA = (
    "doc long, variant long, start long, end long, is_repeat boolean, text binary"
)
_BYTE_HASHES = mix64(np.arange(256))
_COMPARISON_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SuffixDedup:
    """Removes every byte of UTF-8 text covered by a duplicate ``min_bytes``-byte window, keeping the first occurrence.

    Windows may overlap, never cross documents, and are compared on the original input. ``anchor_bytes``,
    ``shard_bytes`` and ``block_bytes`` trade off time against memory and never affect the result. Processing a shard
    takes about 50 times its size in memory.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result.
    Other rows that share an id are ordered by a hash of their text, and null ids sort last.
    """

    min_bytes: int = 100
    anchor_bytes: int = 48
    shard_bytes: int = 3 << 19
    block_bytes: int | None = None
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if (
            min(self.min_bytes, self.anchor_bytes) < 1
            or self.shard_bytes < 32 * self.min_bytes
        ):
            raise ValueError(
                "min_bytes and anchor_bytes must be positive, and a shard must hold 32 windows"
            )

    def find(self, documents: DataFrame, output_col: str = "repeats") -> DataFrame:
        """Add a struct ``output_col`` with the maximal removed byte ``spans``, the ``kept`` bytes and the ``kept_text``.

        A span may start or end inside a multi-byte character. ``kept`` is exact; ``kept_text`` omits such characters.
        """
        passages = select_keyed_texts(documents, self.id_col, self.text_col).select(
            *KEY, lit(0).cast("long").alias("start"), col("text").cast("binary")
        )
        passages = passages.where(length("text") >= self.min_bytes)
        span_dfs = []
        with workspace(documents.sparkSession) as materialize:
            while not span_dfs or passages.count():
                anchor_bytes = (
                    self.min_bytes
                    if span_dfs
                    else min(self.anchor_bytes, self.min_bytes)
                )
                distinct_passages, duplicates = _deduplicate_passages(
                    materialize(self._suspects(passages, anchor_bytes)), materialize
                )
                classified = materialize(self._judge(distinct_passages, materialize))
                span_dfs += [
                    duplicates,
                    classified.where("is_repeat").select(*_POSITION_KEY, "end"),
                ]
                passages = classified.where("NOT is_repeat").select(
                    *_POSITION_KEY, "text"
                )
            spans = reduce(DataFrame.union, span_dfs).groupBy(*KEY)
            spans = stage(
                spans.agg(
                    flatten(collect_list(F.array("start", "end"))).alias(output_col)
                )
            )
        remove_spans = arrow_udf(
            _remove_byte_spans,
            "spans array<struct<start: long, end: long>>, kept binary, kept_text string",
        )
        with_spans = attach(documents, spans, self.id_col, self.text_col)
        return with_spans.withColumn(
            output_col,
            remove_spans.asNondeterministic()(
                text_or_empty(self.text_col).cast("binary"), output_col
            ),
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate spans from the text, preserving all rows and columns. Null text stays null."""
        repeats_col = temp_column_name("repeats")
        text = when(col(self.text_col).isNotNull(), col(repeats_col)["kept_text"])
        return (
            self.find(documents, repeats_col)
            .withColumn(self.text_col, text)
            .drop(repeats_col)
        )

    def _suspects(self, passages: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return candidate passages: runs of windows whose anchor occurs more than once, split where the leader changes."""
        width = self.min_bytes
        # Size segments so that a leader's windows fill at most a quarter of a part, even if stored individually.
        segment_bytes = self.shard_bytes // (8 * width)

        def compute_anchors(row: dict) -> Fingerprints:
            hashes = hash_ngrams(
                _BYTE_HASHES.take(np.frombuffer(row["text"], np.uint8)), anchor_bytes
            )
            positions, n_windows = find_minimizers(hashes, width - anchor_bytes + 1)
            return Fingerprints(
                hashes[positions],
                (row["variant"] >> 1) + (row["start"] + positions) // segment_bytes,
                n_windows,
            )

        def split_by_leader(
            row: dict,
            fingerprints: Fingerprints,
            counts: np.ndarray,
            leaders: np.ndarray,
        ) -> Iterator[tuple]:
            repeated = counts > 1
            if repeated.any():
                run_starts, lengths = find_runs(2 * leaders + repeated)
                run_starts, lengths, offsets = (
                    run_starts[repeated[run_starts]],
                    lengths[repeated[run_starts]],
                    lengths_to_offsets(fingerprints.detail),
                )
                starts = offsets[run_starts].tolist()
                ends = (offsets[run_starts + lengths] + width - 1).tolist()
                has_duplicate_anchors = not mark_run_starts(
                    np.sort(fingerprints.keys[repeated])
                ).all()
                for start, end, leader in zip(
                    starts, ends, leaders[run_starts].tolist()
                ):
                    text = row["text"][start:end]
                    span = (row["start"] + start, row["start"] + end)
                    yield row["doc"], row[
                        "variant"
                    ], *span, leader, has_duplicate_anchors, xxh3_128_digest(text), text

        # When every window is an anchor, each byte yields as many fingerprints as a word does elsewhere.
        weight = max(6 // (width - anchor_bytes + 1), 1)
        return judge_by_census(
            passages,
            compute_anchors,
            split_by_leader,
            _PASSAGES_SCHEMA,
            self.block_bytes,
            weight,
        )

    def _judge(self, passages: DataFrame, materialize: Stage) -> DataFrame:
        """Return runs of duplicate windows, and runs of windows left unresolved because their leader was split."""
        width = self.min_bytes
        n_bytes = F.sum(col("end") - col("start")).alias("n_bytes")
        # A leader with a single passage can contain a duplicate only if an anchor repeats within that document.
        may_repeat = ((count("*") > 1) | bool_or("has_twins")).alias("may_repeat")
        leaders = materialize(
            passages.groupBy("leader").agg(n_bytes, may_repeat).where("may_repeat")
        )
        n_shards = compute_num_blocks(
            passages.sparkSession,
            leaders.agg(F.sum("n_bytes")).first()[0],
            self.shard_bytes,
        )
        n_parts = ceil(col("n_bytes") / (self.shard_bytes // 2))
        # Salt the shard key so that the parts of a skewed leader go to consecutive shards.
        shard = (
            (
                hash_partition_id(n_shards, "leader")
                + hash_partition_id(n_parts, *_POSITION_KEY)
            )
            % n_shards
        ).alias("shard")
        shards = passages.join(leaders, "leader").select(
            *_POSITION_KEY, "text", (n_parts > 1).alias("is_split"), shard
        )
        return shards.groupBy("shard").applyInArrow(
            lambda table: _classify_shard_spans(table, width), _CLASSIFIED_SPANS_SCHEMA
        )


def _deduplicate_passages(
    passages: DataFrame, materialize: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct passage, and the spans of its duplicates."""
    position = struct(*_POSITION_KEY)
    passage = struct(*_POSITION_KEY, "end", "leader", "has_twins", "text")
    first_occurrences = materialize(
        passages.groupBy("digest").agg(F.min(passage).alias("first"))
    )
    first_positions = first_occurrences.select(
        "digest",
        struct(*(col("first")[name].alias(name) for name in _POSITION_KEY)).alias(
            "first"
        ),
    )
    duplicates = passages.join(first_positions, "digest").where(position > col("first"))
    return first_occurrences.select("first.*"), duplicates.select(*_POSITION_KEY, "end")


def _mark_duplicate_windows(
    text: np.ndarray, is_window: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that equal an earlier window in the text."""
    suffixes = build_suffix_array(text)
    suffixes = suffixes[is_window[suffixes]]
    windows = np.ndarray(len(text) - width + 1, f"S{width}", text, strides=(1,))
    is_run_start = np.ones(len(suffixes), bool)
    for offset in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch = windows[suffixes[offset : offset + _COMPARISON_BATCH_SIZE + 1]]
        is_run_start[offset + 1 : offset + len(batch)] = batch[1:] != batch[:-1]
    is_duplicate = is_window.copy()
    is_duplicate[np.minimum.reduceat(suffixes, is_run_start.nonzero()[0])] = False
    return is_duplicate


def _classify_shard_spans(passages: pa.Table, width: int) -> pa.Table:
    passages = passages.sort_by([(name, "ascending") for name in _POSITION_KEY])
    text, offsets = from_blobs(passages["text"], np.uint8)
    lengths = np.diff(offsets)
    is_window = np.ones(len(text), bool)
    is_window[
        concat_ranges(offsets[1:] - width + 1, np.full(len(lengths), width - 1))
    ] = False
    is_duplicate = _mark_duplicate_windows(text, is_window, width)
    should_emit = is_duplicate | is_window & passages["is_split"].to_numpy().repeat(
        lengths
    )

    is_run_start = np.zeros(len(text), bool)
    is_run_start[1:] = (is_duplicate[1:] != is_duplicate[:-1]) | (
        should_emit[1:] != should_emit[:-1]
    )
    is_run_start[offsets[:-1]] = True
    run_starts, n_windows = find_runs_from_mask(is_run_start)
    run_starts, n_bytes = (
        run_starts[should_emit[run_starts]],
        n_windows[should_emit[run_starts]] + width - 1,
    )
    row_indices = offsets.searchsorted(run_starts, "right") - 1
    starts = (
        passages["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
    )
    n_unresolved = n_bytes * ~is_duplicate[run_starts]
    return pa.table(
        {
            **{name: passages[name].take(row_indices) for name in KEY},
            "start": starts,
            "end": starts + n_bytes,
            "is_repeat": is_duplicate[run_starts],
            "text": to_blobs(
                text[concat_ranges(run_starts, n_unresolved)],
                lengths_to_offsets(n_unresolved),
            ),
        }
    )


def _remove_byte_spans(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct(
        [
            ("spans", pa.list_(span_type)),
            ("kept", pa.binary()),
            ("kept_text", pa.string()),
        ]
    )
    for texts, bounds in batches:
        for row_slice in iter_slices_by_bytes(texts):
            rows = []
            for text, row_bounds in zip(
                texts[row_slice].to_pylist(), bounds[row_slice].to_pylist()
            ):
                spans, fragments = [], [text]
                if row_bounds:
                    starts, ends = (
                        array.tolist()
                        for array in merge_spans(
                            np.array(row_bounds[::2]), np.array(row_bounds[1::2])
                        )
                    )
                    spans = list(zip(starts, ends))
                    fragments = [
                        text[start:end]
                        for start, end in zip([0, *ends], [*starts, None])
                    ]
                # Decode fragments separately, or two partial UTF-8 sequences could combine into a spurious character.
                rows.append(
                    (
                        spans,
                        b"".join(fragments),
                        "".join(
                            fragment.decode(errors="ignore") for fragment in fragments
                        ),
                    )
                )
            yield pa.array(rows, result_type)
