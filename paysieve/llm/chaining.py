"""Seed-chain-align search for approximately matching passages between two sequences of word hashes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from paysieve.llm.arrays import merge_spans, concat_ranges, find_runs

# Chain score penalty per word skipped in either sequence. Each matched word scores 1.
GAP_COST = 0.25
# When extending a chain: the penalty per edit, in words, and how many edits without improvement stop the search.
_EDIT_COST, _PATIENCE = 4, 4
# First-pass cap on source positions paired with a repeated seed. The positions advance with each repeat in the target.
_MAX_POSITIONS_PER_SEED = 4


class Anchor(NamedTuple):
    """An exact match, made of overlapping seeds on one diagonal."""

    target: int
    source: int
    length: int


class Alignment(NamedTuple):
    """An alignment of target words ``start`` to ``end`` with a source span, using ``edits`` edit operations."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def moved(self, target_offset: int, source_offset: int) -> Alignment:
        """Return this alignment shifted by the given word offsets in the target and the source."""
        start, end, source_start, source_end, edits = self
        return Alignment(
            start + target_offset,
            end + target_offset,
            source_start + source_offset,
            source_end + source_offset,
            edits,
        )


class NGramIndex:
    """An index from each hash to its positions in a sequence."""

    def __init__(self, hashes: np.ndarray):
        self.places = hashes.argsort(kind="stable")
        self.hashes = hashes[self.places]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's start offset in ``places`` and its number of occurrences."""
        first = self.hashes.searchsorted(hashes)
        return first, self.hashes.searchsorted(hashes, "right") - first


def guaranteed_seed_length(min_words: int, max_edit_rate: float) -> int:
    """Return the longest seed length with a guaranteed exact match in every passage and at both alignment ends."""
    min_exact_run = min(
        size // (int(max_edit_rate * size) + 1)
        for size in range(min_words, 2 * min_words)
    )
    return max(1, min(min_exact_run, _EDIT_COST))


def _find_last_at_least(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the index of the last value at or above each threshold, or -1, with a tolerance for rounding error."""
    return (
        len(values)
        - 1
        - np.maximum.accumulate(values[::-1]).searchsorted(thresholds - 1e-3)
    )


def find_candidate_spans(
    positions: np.ndarray,
    width: int,
    min_words: int,
    max_edit_rate: float,
    max_gap: int,
) -> list[tuple[int, int]]:
    """Return the spans that may contain a passage, given the positions of all possibly shared ``width``-word n-grams.

    An edit changes at most ``width`` n-grams, which bounds the misses between a passage's first and last match.
    """
    if not len(positions) or positions[-1] + width - positions[0] < min_words:
        return []
    budget = width * max_edit_rate
    return _find_spans_within_budget(
        positions,
        positions - np.arange(len(positions)),
        budget,
        width,
        min_words,
        max_gap,
    )


def find_candidate_target_spans(
    positions: np.ndarray,
    width: int,
    min_words: int,
    max_edit_rate: float,
    max_gap: int,
) -> list[tuple[int, int]]:
    """Return tighter spans than ``find_candidate_spans``. Valid only for the target, not for the source.

    Non-overlapping missing n-grams require one edit each, so scattered chance matches
    do not produce a span.
    """
    if not len(positions) or positions[-1] + width - positions[0] < min_words:
        return []
    is_shared = np.zeros(positions[-1] + width, bool)
    is_shared[positions] = is_shared[: positions[0]] = True
    # Left to right, mark with 2 each missing n-gram that needs a new edit. That edit also covers the next width - 1.
    markers = re.sub(
        b"(?s)\0" + b"." * (width - 1), b"\2".ljust(width, b"\1"), is_shared.tobytes()
    )
    edits = (np.frombuffer(markers, np.uint8) == 2).cumsum()[positions]
    return _find_spans_within_budget(
        positions, edits, max_edit_rate, width, min_words, max_gap
    )


def _find_spans_within_budget(
    positions: np.ndarray,
    cumulative_cost: np.ndarray,
    budget: float,
    width: int,
    min_words: int,
    max_gap: int,
) -> list[tuple[int, int]]:
    """Return the union of n-gram spans that have at least ``min_words`` words and cost at most ``budget`` per word."""
    if positions[-1] - positions[0] < len(positions):
        return [(positions.item(0), positions.item(-1) + width)]
    slack = float(budget) * positions - cumulative_cost
    is_large_gap = (
        positions[1:] - positions[:-1] > max(max_gap, _EDIT_COST * _PATIENCE) + width
    )
    slack[1:] -= is_large_gap.cumsum() * ((2 + budget) * (positions[-1] + width))
    ends = positions[_find_last_at_least(slack, slack - budget * width)] + width
    is_long = ends - positions >= min_words
    if not is_long.any():
        return []
    return list(
        zip(
            *(
                bounds.tolist()
                for bounds in merge_spans(positions[is_long], ends[is_long])
            )
        )
    )


def join_seeds(target: NGramIndex, source: NGramIndex, seed_words: int) -> list[Anchor]:
    """Merge shared seeds along diagonals into anchors sorted by target position, capping the matches per seed."""
    first, counts = source.find(target.hashes)
    n_pairs, (starts, lengths) = np.minimum(counts, _MAX_POSITIONS_PER_SEED), find_runs(
        target.hashes
    )
    offsets = concat_ranges(concat_ranges(np.zeros_like(starts), lengths), n_pairs)
    target_pos = target.places.repeat(n_pairs)
    source_pos = source.places[first.repeat(n_pairs) + offsets % counts.repeat(n_pairs)]
    keys = (source_pos - target_pos << 32) + target_pos
    order = keys.argsort()
    starts, n_seeds = find_runs(keys[order] - np.arange(len(order)))
    heads = order[starts]
    return sorted(
        map(
            Anchor,
            target_pos[heads].tolist(),
            source_pos[heads].tolist(),
            (n_seeds + seed_words - 1).tolist(),
        )
    )


def _find_anchor_starts(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of left-maximal seed id matches, sorted by diagonal, without generating other pairs."""
    base = len(target) + len(source) + 2
    index = NGramIndex(source * base + np.append(0, source[:-1] + 2))
    low = index.hashes.searchsorted(target * base)
    high = index.hashes.searchsorted((target + 1) * base)
    first, counts = index.find(target * base + np.append(1, target[:-1] + 2))
    starts = np.append(low, first + counts)
    lengths = np.append(first - low, high - first - counts)
    target_pos = np.tile(np.arange(len(target)), 2).repeat(lengths)
    source_pos = index.places[concat_ranges(starts, lengths)]
    order = np.lexsort((target_pos, source_pos - target_pos))
    return target_pos[order], source_pos[order]


def join_all_seeds(
    target: np.ndarray, source: np.ndarray, seed_words: int
) -> list[Anchor]:
    """Merge all pairs of equal seeds along diagonals into anchors sorted by target position."""
    target, source = np.split(
        np.unique(np.append(target, source), return_inverse=True)[1], [len(target)]
    )
    target_pos, source_pos = _find_anchor_starts(target, source)
    ends = (
        len(target)
        - _find_anchor_starts(target[::-1], source[::-1])[0][::-1]
        + seed_words
        - 1
    )
    return sorted(
        map(
            Anchor,
            target_pos.tolist(),
            source_pos.tolist(),
            (ends - target_pos).tolist(),
        )
    )


def iter_anchor_batches(
    target: np.ndarray, source: np.ndarray, seed_words: int, stride: int
) -> Iterator[list[Anchor]]:
    """Yield the anchors from a capped seed join, then exhaustive batches if the cap dropped any matches.

    The exhaustive batches use overlapping source windows, so any ``stride`` consecutive words fall within one.
    """
    index = NGramIndex(source)
    yield join_seeds(NGramIndex(target), index, seed_words)
    if (index.find(target)[1] > _MAX_POSITIONS_PER_SEED).any():
        for start in range(0, max(len(source) - stride, 1), stride):
            anchors = join_all_seeds(
                target, source[start : start + 2 * stride], seed_words
            )
            yield [
                Anchor(target_pos, start + source_pos, length)
                for target_pos, source_pos, length in anchors
            ]


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, anchor index) pairs."""

    def __init__(self, size: int):
        self.size, self.nodes = size, {}

    def raise_at(self, position: int, value: tuple[float, int]) -> None:
        while position <= self.size:
            self.nodes[position] = max(self.nodes.get(position, value), value)
            position += position & -position

    def best_up_to(self, position: int) -> tuple[float, int]:
        best = (-np.inf, -1)
        while position:
            best = max(best, self.nodes.get(position, best))
            position &= position - 1
        return best


def chain_anchors(anchors: Sequence[Anchor], overlap: int) -> Iterator[list[Anchor]]:
    """Yield disjoint colinear chains of the sorted anchors, highest score first, in O(n log n).

    The gap cost separates into one term per endpoint, so the best predecessor is a prefix maximum. An anchor is
    inserted into the tree once the sweep passes its end. Its last ``overlap`` words may overlap the next anchor.
    """
    ends = sorted(
        (a.target + a.length - overlap, a.source + a.length - overlap, i)
        for i, a in enumerate(anchors)
    )
    tree = _MaxFenwickTree(max((end for _, end, _ in ends), default=0))
    n_inserted = 0
    scores, predecessors = [], []
    for anchor in anchors:
        while ends[n_inserted][0] <= anchor.target:
            target_end, source_end, i = ends[n_inserted]
            tree.raise_at(
                source_end,
                (scores[i] + GAP_COST * (target_end + source_end + 2 * overlap), i),
            )
            n_inserted += 1
        best, i = tree.best_up_to(anchor.source)
        gain = best - GAP_COST * (anchor.target + anchor.source)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(i if gain > 0 else -1)

    unused = set(range(len(anchors)))
    for i in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(anchors[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def merge_chains(
    chains: Sequence[list[Anchor]], overlap: int, max_gap: int
) -> Iterator[list[Anchor]]:
    """Merge consecutive chains at most ``max_gap`` words apart, ordering the results by their best member chain.

    Where edits are dense, a gap's penalty outweighs a short anchor's score even if most words in the gap match.
    """
    cell_size = max_gap + overlap + 1
    heads = defaultdict(dict)
    successors = {}
    for i, (head, *_) in enumerate(chains):
        heads[head.target // cell_size, head.source // cell_size][i] = head
    for i, (*_, tail) in enumerate(chains):
        target_end, source_end = (
            tail.target + tail.length - overlap,
            tail.source + tail.length - overlap,
        )
        cells = [
            heads.get((target_end // cell_size + di, source_end // cell_size + dj), {})
            for di in (0, 1)
            for dj in (0, 1)
        ]
        candidates = {
            j: cell
            for cell in cells
            for j, head in cell.items()
            if 0 <= head.target - target_end < cell_size
            and 0 <= head.source - source_end < cell_size
        }
        if candidates:
            successors[i] = best = min(candidates)
            del candidates[best][best]
    groups = [[i] for i in set(range(len(chains))).difference(successors.values())]
    for group in groups:
        while group[-1] in successors:
            group.append(successors[group[-1]])
    for group in sorted(groups, key=min):
        yield [anchor for i in group for anchor in chains[i]]


def _wavefronts(left: list, right: list) -> Iterator[dict[int, int]]:
    """Yield the furthest ``left`` offset per diagonal for 0, 1, 2... edits. Diagonal d is d words ahead in ``right``."""
    wavefront = {0: 0}
    while True:
        for diagonal, i in wavefront.items():
            while (
                i < len(left)
                and i + diagonal < len(right)
                and left[i] == right[i + diagonal]
            ):
                i += 1
            wavefront[diagonal] = i
        yield wavefront
        previous, wavefront = wavefront, dict(wavefront)
        for diagonal, i in previous.items():
            for next_diagonal, offset in (
                (diagonal, i + 1),
                (diagonal - 1, i + 1),
                (diagonal + 1, i),
            ):
                if wavefront.get(next_diagonal, -1) < offset <= len(
                    left
                ) and offset + next_diagonal <= len(right):
                    wavefront[next_diagonal] = offset


def edit_distance(left: list, right: list) -> int:
    """Return the Levenshtein distance between two lists."""
    if set(left).isdisjoint(right):
        return max(len(left), len(right))
    wavefronts = enumerate(_wavefronts(left, right))
    return next(
        edits
        for edits, wavefront in wavefronts
        if wavefront.get(len(right) - len(left)) == len(left)
    )


def _extend_alignment(left: np.ndarray, right: np.ndarray) -> tuple[int, int, int]:
    """Return the left length, right length and edit count of the best-scoring prefix alignment."""
    best_score = 0
    best = (0, 0, 0)
    max_words = min(len(left), len(right))
    left, right = left.tolist(), right.tolist()
    if set(left).isdisjoint(right):
        return best
    for edits, wavefront in enumerate(_wavefronts(left, right)):
        for diagonal, i in wavefront.items():
            if (score := min(i, i + diagonal) - _EDIT_COST * edits) > best_score:
                best_score, best = score, (i, i + diagonal, edits)
        if (
            edits - best[2] >= _PATIENCE
            or max_words - _EDIT_COST * (edits + 1) <= best_score
        ):
            return best


def align_chain(
    chain: Sequence[Anchor],
    target: np.ndarray,
    source: np.ndarray,
    max_gap: int,
    max_edit_rate: float,
) -> Iterator[Alignment]:
    """Align the gaps of a chain and extend its ends, splitting it at gaps longer than ``max_gap`` words.

    A segment above ``max_edit_rate`` yields its longest valid subsegments, so a spurious seed cannot mask a passage.
    """
    segments = []
    for start, source_start, length in chain:
        step = Alignment(start, start + length, source_start, source_start + length, 0)
        if segments:
            last = segments[-1][-1]
            overlap = max(last.end - start, last.source_end - source_start, 0)
            gaps = (
                target[last.end : start + overlap],
                source[last.source_end : source_start + overlap],
            )
            if max(map(len, gaps)) <= max_gap:
                segments[-1].append(
                    step._replace(
                        edits=last.edits
                        + edit_distance(*(gap.tolist() for gap in gaps))
                    )
                )
                continue
        segments.append([step])
    max_extension = 2 * max_gap
    for steps in segments:
        start, end, source_start, source_end, edits = _alignment_between(
            steps[0], steps[-1]
        )
        backward = _extend_alignment(
            target[:start][::-1][:max_extension],
            source[:source_start][::-1][:max_extension],
        )
        forward = _extend_alignment(
            target[end:][:max_extension], source[source_end:][:max_extension]
        )
        edits += backward[2] + forward[2]
        extended = Alignment(
            start - backward[0],
            end + forward[0],
            source_start - backward[1],
            source_end + forward[1],
            edits,
        )
        if edits <= max_edit_rate * (extended.end - extended.start):
            yield extended
        else:
            yield from _split_by_edit_rate(steps, max_edit_rate)


def _alignment_between(first: Alignment, last: Alignment) -> Alignment:
    """Return the alignment spanning two steps of a segment. Step edit counts are cumulative within the segment."""
    return Alignment(
        first.start,
        last.end,
        first.source_start,
        last.source_end,
        last.edits - first.edits,
    )


def _split_by_edit_rate(
    steps: Sequence[Alignment], max_edit_rate: float
) -> Iterator[Alignment]:
    starts, ends, _, _, edits = np.array(steps).T
    last_covered = -1
    for first, last in enumerate(
        _find_last_at_least(
            max_edit_rate * ends - edits, max_edit_rate * starts - edits
        )
    ):
        if last > last_covered:
            last_covered = last
            yield _alignment_between(steps[first], steps[last])
