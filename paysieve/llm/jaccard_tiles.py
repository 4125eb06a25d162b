"""Executor-side logic of the Jaccard join: filter and verify candidate pairs within one size-bounded tile."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

from paysieve.llm.arrays import from_blobs, lengths_to_offsets, concat_ranges
from paysieve.llm.hashing import mix64


def prefix_length(size, n_shared, threshold: Fraction):
    """Return the number of shared shingles in a set's prefix. A value below 1 means the set cannot match.

    A match requires an overlap of at least ``k = ceil(threshold * size)`` shingles, so under any global ordering the
    first common shingle precedes the last ``k - 1``. Unshared shingles sort first in every ordering.
    """
    return n_shared + (-size * threshold.numerator // threshold.denominator) + 1


def _build_overlap_bitsets(prefixes: Sequence[list[int]]) -> list[int]:
    """Return, for each prefix, a bitset of the prefixes that share a shingle with it."""
    inverted_index = defaultdict(int)
    for row, prefix in enumerate(prefixes):
        bit = 1 << row
        for shingle in prefix:
            inverted_index[shingle] |= bit
    return [reduce(or_, map(inverted_index.get, prefix), 0) for prefix in prefixes]


class Tile:
    """A batch of shingle sets to compare, with columns ``doc``, ``size``, ``shared`` (rarest first) and ``side``.

    Sets on side 0 are compared with those on side 1. Sets on side 2 belong to both sides.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction, n_orders: int):
        self.threshold = threshold
        self.docs, self.sizes, self.sides = (
            rows[name].to_numpy() for name in ("doc", "size", "side")
        )
        shingles, self.offsets = from_blobs(rows["shared"], np.uint64)
        self.n_shared = np.diff(self.offsets)
        encoded = pa.array(shingles).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.marks = np.zeros(len(encoded.dictionary), bool)

        lengths = prefix_length(self.sizes, self.n_shared, threshold).tolist()
        bounds = list(zip(self.offsets.tolist(), self.offsets[1:].tolist(), lengths))
        self.sharing = _build_overlap_bitsets(
            [shingles[start : start + n].tolist() for start, _, n in bounds]
        )
        for order in range(1, n_orders):
            ranks = mix64(shingles, order)
            bitsets = _build_overlap_bitsets(
                [np.sort(ranks[start:end])[:n].tolist() for start, end, n in bounds]
            )
            self.sharing = [acc & bitset for acc, bitset in zip(self.sharing, bitsets)]

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with the rows whose prefixes overlap its own under every ordering."""
        pending = self.sides != 0
        for row in (self.sides != 1).nonzero()[0].tolist():
            pending[row] = False
            bits = np.frombuffer(
                self.sharing[row].to_bytes(len(pending) // 8 + 1, "little"), np.uint8
            )
            yield row, (
                np.unpackbits(bits, count=len(pending), bitorder="little") & pending
            ).nonzero()[0]

    def _verified(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose similarity to ``row`` meets the threshold, and their overlap counts."""
        numerator = self.threshold.numerator
        denominator = self.threshold.numerator + self.threshold.denominator
        min_overlaps = -(
            -numerator * (self.sizes[row] + self.sizes[candidates]) // denominator
        )
        can_match = (
            np.minimum(self.n_shared[row], self.n_shared[candidates]) >= min_overlaps
        )
        candidates = candidates[can_match]
        min_overlaps = min_overlaps[can_match]
        if not len(candidates):
            return candidates, min_overlaps
        row_codes = self.codes[self.offsets[row] : self.offsets[row + 1]]
        lengths = self.n_shared[candidates]
        self.marks[row_codes] = True
        hits = self.marks.take(
            self.codes.take(concat_ranges(self.offsets[candidates], lengths))
        )
        self.marks[row_codes] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return candidates[overlaps >= min_overlaps], overlaps[overlaps >= min_overlaps]

    def pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield every similar pair of documents, lower id first, with its Jaccard similarity."""
        for row, candidates in self.candidates():
            matches, overlaps = self._verified(row, candidates)
            similarities = overlaps / (self.sizes[row] + self.sizes[matches] - overlaps)
            doc_id = self.docs[row]
            match_ids = self.docs[matches]
            yield from zip(
                np.minimum(doc_id, match_ids),
                np.maximum(doc_id, match_ids),
                similarities,
            )

    def bridges(self, roots: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges between component roots, giving the same connectivity as ``pairs``.

        Sets that are already connected are not compared, so a tile of near-duplicates takes linear time.
        """
        roots = roots.copy()
        for row, candidates in self.candidates():
            unconnected = candidates[roots[candidates] != roots[row]]
            if len(unconnected) and len(matches := self._verified(row, unconnected)[0]):
                min_root, *merged_roots = np.unique(
                    np.append(roots[matches], roots[row])
                ).tolist()
                roots[np.isin(roots, merged_roots)] = min_root
                yield from ((root, min_root) for root in merged_roots)
