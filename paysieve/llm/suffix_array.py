"""Suffix sorting by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016), for one shard of text.

Suffixes are initially grouped by first byte. Groups are processed in descending order: each suffix extends the
prefix of its previous smaller suffix, which is promoted to a new group of suffixes with the same extended prefix.
Afterwards, the suffixes in each group share their longest Lyndon prefix. One ascending pass then sorts each
group by the suffixes that follow that prefix. No lexicographic renaming or recursion is needed.

Adjacent independent groups are processed in batches so that the work is vectorized in numpy.
"""

from __future__ import annotations

import numpy as np

from paysieve.llm.arrays import find_runs_from_mask, lengths_to_offsets, find_runs

# Minimum and maximum number of slots scanned per step to find groups that can be batched.
_MIN_REACH, _MAX_REACH = 256, 1 << 16


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. A group is a range of slots in ``order``, identified by its first slot.

    Positions are 1-based. Position 0 and the position past the end are sentinels, smaller than any suffix.
    """

    def __init__(self, text: np.ndarray):
        self.n_slots = len(text) + 1
        positions = np.arange(self.n_slots + 1, dtype=np.int32)
        counts = np.bincount(text, minlength=256)
        starts = (lengths_to_offsets(counts)[:-1] + 1).astype(np.int32)
        self.order, self.slot, self.group, self.size, self.copies = np.zeros(
            (5, len(positions)), np.int32
        )
        self.order[1:-1] = text.argsort(kind="stable")
        self.order[1:-1] += 1
        self.slot[self.order[1:-1]] = positions[1:-1]
        self.group[1:-1] = starts[text]
        self.size[starts[counts > 0]] = counts[counts > 0]
        # Doubly linked list of unprocessed suffixes. When a suffix is processed, ``previous`` points to its
        # previous smaller suffix, or to a suffix in the same group with the same previous smaller suffix.
        self.previous = positions - 1
        self.following = positions + 1

    def refine(self) -> None:
        """Refine the groups in descending order until each holds the suffixes of a single Lyndon prefix."""
        high, scan_size = self.n_slots, _MIN_REACH
        while high > 1:
            low = int(self.group[self.order[max(high - scan_size, 1)]])
            members = self.order[low:high]
            groups = self.group.take(members)
            prev_groups = self.group.take(self.previous.take(members))
            blocked_group = int(
                (np.minimum(groups, prev_groups) * (groups != prev_groups)).max()
            )
            if blocked_group >= low:
                low = blocked_group + int(self.size[blocked_group])
            self._append_to_previous_smaller(
                np.sort(self.order[low:high]).astype(np.intp), low
            )
            high, scan_size = low, min(max(3 * (high - low), _MIN_REACH), _MAX_REACH)

    def _append_to_previous_smaller(self, members: np.ndarray, low: int) -> None:
        """Unlink each run of equal prefixes and extend the prefix of its previous smaller suffix."""
        predecessors = self.previous.take(members)
        first, lengths = find_runs_from_mask(self.group.take(predecessors) < low)
        last = first + lengths - 1
        parents = predecessors.take(first).astype(np.intp)
        successors = self.following.take(members.take(last))
        if len(first) < len(members):
            self.following[members] = successors.repeat(lengths)
            self.copies[members] = last.repeat(lengths) - np.arange(len(members))
        self.following[parents] = successors
        self.previous[successors] = parents
        # A run is never longer than its group, so this single key sorts by group and then by run length.
        self._promote(parents, self.group.take(members.take(first)) + lengths - 1)

    def _promote(self, parents: np.ndarray, extension_keys: np.ndarray) -> None:
        """Move the parents to the highest slots of their groups, creating a new group for each extension key."""
        keys = self.group.take(parents).astype(np.int64) << 32 | extension_keys
        sort_order = keys.argsort()
        parents = parents.take(sort_order)
        keys = keys.take(sort_order)
        old_groups = keys >> 32
        run_starts, n_promoted = find_runs(old_groups)
        affected_groups = old_groups.take(run_starts)
        self.size[affected_groups] = n_remaining = (
            self.size.take(affected_groups) - n_promoted
        )
        boundary = affected_groups + n_remaining
        target_slots = (boundary - run_starts).repeat(n_promoted) + np.arange(
            len(parents)
        )

        run_starts, sizes = find_runs(keys)
        new_groups = target_slots.take(run_starts)
        self.size[new_groups] = sizes
        self.group[parents] = new_groups.repeat(sizes)

        # Move non-promoted suffixes out of the target slots and into the slots parents vacate below the boundary.
        vacated = self.slot.take(parents)
        displaced = self.order.take(target_slots)
        self.slot[parents] = 0
        displaced = displaced[self.slot.take(displaced) > 0]
        vacated = np.sort(vacated[vacated < boundary.repeat(n_promoted)])
        self.order[vacated], self.slot[displaced] = displaced, vacated
        self.order[target_slots], self.slot[parents] = parents, target_slots

    def emit(self) -> np.ndarray:
        """Sort each group, lowest first, by prefix repeat count and successor rank, and return the suffix array."""
        low, scan_size = 1, _MIN_REACH
        while low < self.n_slots:
            last_group = self.group[self.order[min(low + scan_size, self.n_slots - 1)]]
            members = self.order[low : last_group + self.size[last_group]].astype(
                np.intp
            )
            groups = self.group.take(members)
            successor_ranks = self.slot.take(self.following.take(members))
            blocked = (
                (successor_ranks >= low) & (self.size.take(groups) > 1)
            ).nonzero()[0]
            count = int(groups[blocked[0]]) - low if len(blocked) else len(members)
            members = members[:count]
            keys = (groups[:count] + self.copies.take(members)).astype(
                np.int64
            ) << 32 | successor_ranks[:count]
            self.order[low : low + count] = members = members.take(keys.argsort())
            self.slot[members] = np.arange(low, low + count)
            low = low + count
            scan_size = min(max(3 * count, _MIN_REACH), _MAX_REACH)
        return self.order[1:-1] - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``text`` must be a byte array under 2 GiB."""
    groups = _SuffixGroups(text)
    groups.refine()
    return groups.emit()
