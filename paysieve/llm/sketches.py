"""Compact text sketches for prefiltering a batch of candidate pairs before joining their full texts.

Words are bucketed by a few bits of their hash. Collisions can cause false positives, but never false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paysieve.llm.arrays import from_blobs

_N_BUCKETS = 512


def _bucket_words(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes % _N_BUCKETS).astype(np.uint16)


def build_target_sketch(word_hashes: np.ndarray, is_covered: np.ndarray) -> bytes:
    """Pack each word's hash bucket and covered flag into two bytes."""
    return (_bucket_words(word_hashes) << 1 | is_covered).tobytes()


def build_source_sketch(word_hashes: np.ndarray) -> bytes:
    """Build a bitmap of the hash buckets that contain at least one word."""
    return np.packbits(
        np.bincount(_bucket_words(word_hashes), minlength=_N_BUCKETS) > 0
    ).tobytes()


def may_match(
    targets: pa.Array, sources: pa.Array, min_words: int, max_edit_share: float
) -> np.ndarray:
    """Return a mask of the target-source pairs that may share a passage.

    A pair passes if some target span of at least ``min_words`` words includes an uncovered word and has at most
    ``max_edit_share`` of its words missing from the source. Like a passage, the span must begin and end with a
    shared word. Pairs without sketches always pass.
    """
    (word_codes, offsets), (bitmaps, bitmap_offsets) = from_blobs(
        targets, np.uint16
    ), from_blobs(sources, np.uint8)
    lengths = np.diff(offsets)
    positions = np.arange(len(word_codes))
    pair_ids = np.arange(len(lengths)).repeat(lengths)
    is_shared = np.unpackbits(bitmaps).view(bool)[
        8 * bitmap_offsets[pair_ids] + (word_codes >> 1)
    ]
    scores = is_shared - (1.0 - max_edit_share)
    # Offset each pair's prefix sums below those of all earlier pairs, so one running minimum covers the batch.
    prefix_sums = scores.cumsum() - pair_ids * (2 * lengths.max(initial=0) + 1)
    latest_starts = np.minimum(
        positions + 1 - min_words,
        np.maximum.accumulate(np.where(word_codes & 1, -1, positions)),
    )
    min_prefix_sums = np.minimum.accumulate(
        np.where(is_shared, prefix_sums - scores, np.inf)
    )[latest_starts.clip(0)]
    matches = lengths == 0
    matches[
        pair_ids[
            is_shared
            & (latest_starts >= offsets[pair_ids])
            & (prefix_sums >= min_prefix_sums - 1e-3)
        ]
    ] = True
    return matches
