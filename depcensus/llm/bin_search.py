"""Per-task bin packing: best fit decreasing, then local search over underfull bins.

Each move or swap increases the load of the fuller of two bins, which raises the sum of squared
loads. Slack therefore concentrates in a few bins, until those are empty and can be dropped.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations


def pack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins as lists of indices into `sizes`. Each size must be between 1 and `capacity`."""
    return improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_load = _BinSizeIndex()
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if load := bins_by_load.highest(capacity - sizes[item]):
            bin_id = bins_by_load.any_at(load)
            bins_by_load.remove(load, bin_id)
        else:
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(item)
        bins_by_load.add(load + sizes[item], bin_id)
    return bins


def improve_packing(
    bins: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Move and swap items until no underfull bin can gain from an emptier one."""
    search = _LocalSearch([list(items) for items in bins], sizes, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _BinSizeIndex:
    """Index of bin ids by positive size, with a bitset tracking the sizes in use."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 1

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._in_use |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._in_use ^= 1 << size

    def highest(self, limit: int) -> int:
        """Return the largest indexed size up to `limit`, or 0 if there is none."""
        return (self._in_use & ((2 << limit) - 1)).bit_length() - 1

    def any_at(self, size: int) -> int:
        return next(reversed(self._bins[size]))


class _LocalSearch:
    """Greedy local search that exchanges single items and pairs between underfull bins."""

    def __init__(
        self, bins: list[list[int]], sizes: Sequence[int], capacity: int
    ) -> None:
        self.bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._slack = [capacity - sum(sizes[item] for item in items) for items in bins]
        self._offers = {1: _BinSizeIndex(), 2: _BinSizeIndex()}
        self._bundles: dict[int, dict[tuple[int, int], tuple[int, ...]]] = {}

    def sweep(self) -> bool:
        """Try to improve each underfull bin, fullest first; return whether anything changed."""
        heap = sorted(
            (slack, bin_id)
            for bin_id, slack in enumerate(self._slack)
            if slack % self._capacity
        )
        for _, bin_id in heap:
            self._offer(bin_id)
        changed = False
        while heap:
            slack, target = heapq.heappop(heap)
            if slack != self._slack[target]:
                heapq.heappush(heap, (self._slack[target], target))
                continue
            self._withdraw(target)
            while self._slack[target] and self._take_best_offer(target):
                changed = True
        return changed

    def _take_best_offer(self, target: int) -> bool:
        """Apply the best move or 1:1, 2:1 or 1:2 swap; return False if none improves `target`."""
        best_gain, best_move = 0, None
        for (out_count, out_size), outgoing in [
            ((0, 0), ()),
            *self._bundles_of(target).items(),
        ]:
            for in_count in (1, 2) if out_count == 1 else (1,):
                in_size = self._offers[in_count].highest(out_size + self._slack[target])
                if in_size - out_size > best_gain:
                    best_gain = in_size - out_size
                    best_move = (outgoing, in_count, in_size)
        if best_move is None:
            return False
        outgoing, in_count, in_size = best_move
        source = self._offers[in_count].any_at(in_size)
        incoming = self._bundles_of(source)[in_count, in_size]
        self._withdraw(source)
        self._replace(target, outgoing, incoming, best_gain)
        self._replace(source, incoming, outgoing, -best_gain)
        self._offer(source)
        return True

    def _replace(self, bin_id: int, removed: tuple, added: tuple, gain: int) -> None:
        self.bins[bin_id] = [
            item for item in self.bins[bin_id] if item not in removed
        ] + [*added]
        self._slack[bin_id] -= gain
        del self._bundles[bin_id]

    def _bundles_of(self, bin_id: int) -> dict[tuple[int, int], tuple[int, ...]]:
        """Return a bin's single items and pairs, deduplicated by (count, total size)."""
        if bin_id not in self._bundles:
            sizes = self._sizes
            items = sorted(self.bins[bin_id], key=sizes.__getitem__)
            items = [
                x
                for i, x in enumerate(items)
                if i < 2 or sizes[items[i - 2]] < sizes[x]
            ]
            singles = {(1, sizes[item]): (item,) for item in items}
            pairs = {
                (2, sizes[a] + sizes[b]): (a, b) for a, b in combinations(items, 2)
            }
            self._bundles[bin_id] = singles | pairs
        return self._bundles[bin_id]

    def _offer(self, bin_id: int) -> None:
        for count, size in self._bundles_of(bin_id):
            self._offers[count].add(size, bin_id)

    def _withdraw(self, bin_id: int) -> None:
        for count, size in self._bundles_of(bin_id):
            self._offers[count].remove(size, bin_id)
