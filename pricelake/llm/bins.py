"""Bin packing for a bounded group of lengths: best-fit decreasing followed by swap-based local search."""

import heapq
from collections import Counter
from itertools import combinations

import numpy as np

Bin = list[int]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins_by_free_space: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    has_bins = bytearray(capacity + 1)
    for length in sorted(lengths, reverse=True):
        free_space = has_bins.find(1, length)
        if free_space < 0:
            free_space, target_bin = capacity, []
        else:
            target_bin = bins_by_free_space[free_space].pop()
            has_bins[free_space] = bool(bins_by_free_space[free_space])
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        has_bins[free_space - length] = True
    return [items for bucket in bins_by_free_space for items in bucket]


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins while doing so increases the sum of squared bin loads.

    A swap trades one or two items for up to two items with a smaller total length. Each swap makes the loads
    more uneven, which consolidates free space until some bins are empty. Empty bins are dropped.
    """
    swap_index = _SwapIndex(bins, capacity)
    while swap_index.sweep():
        pass
    return [items for items in swap_index.bins if items]


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of up to two items to one subset with that sum."""
    counts = Counter(items)
    duplicate_pairs = [(item, item) for item, count in counts.items() if count > 1]
    return {
        sum(subset): subset
        for subset in (*duplicate_pairs, *combinations(counts, 2), *zip(counts), ())
    }


class _SwapIndex:
    """Index of item subsets in underfull bins, keyed by the free space the bin would have without the subset."""

    def __init__(self, bins: list[Bin], capacity: int):
        self.bins = [list(items) for items in bins]
        self._capacity = capacity
        self._edits = [0] * len(bins)
        self._offers: list[list[tuple]] = [[] for _ in range(capacity + 1)]
        self._lightest = np.full(capacity + 1, capacity)
        for bin_id in range(len(bins)):
            self._post(bin_id)

    def sweep(self) -> bool:
        """Apply improving swaps to each underfull bin, emptiest first. Return whether any bin changed."""
        changed = False
        for bin_id in sorted(range(len(self.bins)), key=self._room, reverse=True):
            while self._unload(bin_id):
                changed = True
        return changed

    def _room(self, bin_id: int) -> int:
        return self._capacity - sum(self.bins[bin_id])

    def _post(self, bin_id: int) -> None:
        free_space = self._room(bin_id)
        if 0 < free_space < self._capacity:
            for total, subset in _subsets_by_total(self.bins[bin_id]).items():
                heap = self._offers[free_space + total]
                heapq.heappush(heap, (total, bin_id, self._edits[bin_id], subset))
                self._lightest[free_space + total] = heap[0][0]

    def _unload(self, source_id: int) -> bool:
        free_space = self._room(source_id)
        if not 0 < free_space < self._capacity:
            return False
        for total, source_items in sorted(
            _subsets_by_total(self.bins[source_id]).items(), reverse=True
        )[:-1]:
            # A swap improves the objective iff the target ends up fuller than either bin was. Try tightest fits first.
            for slack in np.flatnonzero(
                self._lightest[total : total + free_space] < total
            ).tolist():
                candidate = self._lightest_offer(total + slack, source_id)
                if candidate and candidate[0] < total:
                    _, target_id, _, target_items = candidate
                    self._replace(source_id, source_items, target_items)
                    self._replace(target_id, target_items, source_items)
                    return True
        return False

    def _lightest_offer(self, space: int, source_id: int) -> tuple | None:
        heap, source_candidates = self._offers[space], []
        while heap and (
            heap[0][1] == source_id or heap[0][2] != self._edits[heap[0][1]]
        ):
            candidate = heapq.heappop(heap)
            if candidate[2] == self._edits[candidate[1]]:
                source_candidates.append(candidate)
        best_candidate = heap[0] if heap else None
        for candidate in source_candidates:
            heapq.heappush(heap, candidate)
        self._lightest[space] = heap[0][0] if heap else self._capacity
        return best_candidate

    def _replace(
        self, bin_id: int, old_items: tuple[int, ...], new_items: tuple[int, ...]
    ) -> None:
        for item in old_items:
            self.bins[bin_id].remove(item)
        self.bins[bin_id].extend(new_items)
        self._edits[bin_id] += 1
        self._post(bin_id)
