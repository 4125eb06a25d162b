"""Forward-filtering backward-sampling over a SentencePiece lattice (Kudo, 2018), for a batch of UTF-8 texts.

No piece can span a byte pair that never occurs in the vocabulary, so the lattice splits at those pairs into
independent *segments*, mostly words. The forward pass runs once per distinct segment, and the backward pass once per
occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.llm.arrays import (
    from_blobs,
    find_runs_from_mask,
    lengths_to_offsets,
    concat_ranges,
    to_blobs,
)
from paysieve.llm.hashing import mix64


class Lattice(NamedTuple):
    """A reverse trie of pieces, in which one traversal finds every piece that ends at a given byte.

    Nodes 0 to 255 represent the last byte. Node ``256 + i`` is reached by the transition ``steps[i]``, encoded as
    ``parent << 8 | byte``.
    """

    steps: np.ndarray
    endings: np.ndarray
    ending_offsets: np.ndarray
    lengths: np.ndarray
    log_weights: np.ndarray
    is_joined: np.ndarray

    @classmethod
    def build(
        cls, pieces: Sequence[bytes], byte_ids: Sequence[int], log_weights: np.ndarray
    ) -> Lattice:
        """Build the trie. ``byte_ids`` are the fallbacks for bytes 0 to 255, used only for out-of-vocabulary characters."""
        fallback_ids = set(byte_ids)
        piece_to_id = {
            piece: i
            for i, piece in enumerate(pieces)
            if piece and i not in fallback_ids
        }
        nodes = {bytes([byte]): byte for byte in range(256)}
        transitions = []
        is_joined = np.zeros((256, 256), bool)
        is_joined[:, 0x80:0xC0] = True
        for piece in piece_to_id:
            for start in reversed(range(len(piece) - 1)):
                if piece[start:] not in nodes:
                    is_joined[piece[start], piece[start + 1]] = True
                    transitions.append(nodes[piece[start + 1 :]] << 8 | piece[start])
                    nodes[piece[start:]] = len(nodes)
        node_matches = []
        for suffix in nodes:
            matches = (
                node_matches[nodes[suffix[1:]]]
                if len(suffix) > 1
                else [byte_ids[suffix[0]]]
            )
            if suffix in piece_to_id:
                matches = (
                    [piece_to_id[suffix], *matches]
                    if len(suffix.decode()) > 1
                    else [piece_to_id[suffix]]
                )
            node_matches.append(matches)
        flat_ids = np.array([piece for ids in node_matches for piece in ids])
        offsets = lengths_to_offsets(list(map(len, node_matches)))
        lengths = np.array([len(piece) for piece in pieces])
        return cls(
            np.array(transitions, int),
            flat_ids,
            offsets,
            lengths,
            log_weights,
            is_joined.ravel(),
        )

    def _deepest_nodes(self, text: np.ndarray, depths: np.ndarray) -> np.ndarray:
        nodes = text.astype(np.int64)
        transitions = pa.array(self.steps)
        active, lookback = np.arange(len(text)), 1
        while len(active := active[depths[active] > lookback]):
            matches = (
                pc.index_in(
                    pa.array(nodes[active] << 8 | text[active - lookback]), transitions
                )
                .fill_null(-1)
                .to_numpy()
            )
            active = active[matches >= 0]
            lookback = lookback + 1
            nodes[active] = 256 + matches[matches >= 0]
        return nodes

    def _filter_forward(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index of each byte's first incoming edge, and each edge's piece id and sampling probability."""
        depths = concat_ranges(np.ones(len(offsets) - 1, int), np.diff(offsets))
        by_depth = depths.astype(np.min_scalar_type(depths.max())).argsort(
            kind="stable"
        )
        nodes = self._deepest_nodes(text, depths)[by_depth]
        n_edges = np.diff(self.ending_offsets)[nodes]
        pieces = self.endings[concat_ranges(self.ending_offsets[nodes], n_edges)]
        edge_offsets = lengths_to_offsets(n_edges)

        log_totals = np.zeros(len(text))
        probs = np.empty(len(pieces))
        for depth, (low, high) in enumerate(
            pairwise(np.bincount(depths).cumsum().tolist()), 1
        ):
            ends = by_depth[low:high]
            counts = n_edges[low:high]
            edges = slice(edge_offsets[low], edge_offsets[high])
            starts = edge_offsets[low:high] - edges.start
            lengths = self.lengths[pieces[edges]]
            scores = self.log_weights[pieces[edges]] + log_totals[
                ends.repeat(counts) - lengths
            ] * (lengths < depth)
            max_scores = np.maximum.reduceat(scores, starts)
            weights = np.exp(scores - max_scores.repeat(counts))
            totals = np.add.reduceat(weights, starts)
            log_totals[ends], probs[edges] = max_scores + np.log(
                totals
            ), weights / totals.repeat(counts)
        # Each byte's last incoming edge absorbs any probability mass lost to rounding.
        probs[edge_offsets[1:] - 1] = np.inf
        first_edges = np.empty(len(text), np.int64)
        first_edges[by_depth] = edge_offsets[:-1]
        return first_edges, pieces, probs

    def sample(
        self, text: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per row in proportion to its weight, and return the piece ids and row offsets.

        Each random draw depends only on the row's seed and the position in the row, not on other rows in the batch.
        """
        if not len(text):
            return np.empty(0, np.int32), offsets
        is_boundary = np.ones(len(text) + 1, bool)
        is_boundary[1:-1] = ~self.is_joined.take(
            text[:-1].astype(np.uint16) << 8 | text[1:]
        )
        is_boundary[offsets] = True
        starts, segment_lengths = find_runs_from_mask(is_boundary[:-1])
        segments = to_blobs(
            text, lengths_to_offsets(segment_lengths)
        ).dictionary_encode()
        distinct_text, distinct_offsets = from_blobs(segments.dictionary, np.uint8)
        first_edges, pieces, probs = self._filter_forward(
            distinct_text, distinct_offsets
        )

        positions = starts + segment_lengths - 1
        distinct_shifts = distinct_offsets[segments.indices.to_numpy()] - starts
        rng_shifts = (mix64(seeds).view(np.int64) - offsets[:-1]).repeat(
            np.diff(starts.searchsorted(offsets))
        )
        sampled_ids = np.full(len(text), -1, np.int32)
        while len(positions):
            edges = first_edges[positions + distinct_shifts]
            draws = (mix64(positions + rng_shifts) >> 11) * 2.0**-53 - probs[edges]
            pending = (draws >= 0).nonzero()[0]
            while len(pending):
                edges[pending] += 1
                draws[pending] = residuals = draws[pending] - probs[edges[pending]]
                pending = pending[residuals >= 0]
            sampled_ids[positions] = piece_ids = pieces[edges]
            positions -= self.lengths[piece_ids]
            active = (positions >= starts).nonzero()[0]
            positions = positions[active]
            starts = starts[active]
            distinct_shifts = distinct_shifts[active]
            rng_shifts = rng_shifts[active]
        ends = (sampled_ids >= 0).nonzero()[0]
        return sampled_ids[ends], ends.searchsorted(offsets)
