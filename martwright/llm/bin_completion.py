"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003).

The input is a histogram of item sizes and the output is a bin count for each pattern, so the
running time depends on the capacity and not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

# The item sizes in one bin, in descending order.
BinPattern = tuple[int, ...]
Packing = Counter[BinPattern]

MAX_SEARCH_STEPS = 500_000


def pack_bins(
    counts: Mapping[int, int], capacity: int, steps: int = MAX_SEARCH_STEPS
) -> Packing:
    """Pack `counts[size]` items of each size from 1 to `capacity`, minimising the number of bins.

    Best fit decreasing provides the initial solution. The first search repacks only its partially
    filled bins, and the second repacks all items. Each search is limited to `steps` steps; if the
    second finishes within that budget, the result is optimal.
    """
    incumbent = best_fit(counts, capacity)
    full_bins = Counter(
        {pattern: n for pattern, n in incumbent.items() if sum(pattern) == capacity}
    )
    incumbent = (
        full_bins + _BinCompletionSearch(incumbent - full_bins, capacity, steps).run()
    )
    return _BinCompletionSearch(incumbent, capacity, steps).run()


def best_fit(counts: Mapping[int, int], capacity: int) -> Packing:
    """Pack items with best fit decreasing, processing bins with the same pattern as a group."""
    bins: list[tuple[int, BinPattern, int]] = []
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (size,))
            residual, pattern, copies = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            per_bin = min(residual // size, remaining)
            bins_used = min(copies, remaining // per_bin)
            remaining -= bins_used * per_bin
            insort(
                bins,
                (residual - per_bin * size, pattern + (size,) * per_bin, bins_used),
            )
            if pattern and bins_used < copies:
                insort(bins, (residual, pattern, copies - bins_used))
    packing = Packing()
    for _, pattern, copies in bins:
        packing[pattern] += copies
    return packing


def waste_lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the unused space in bins with an item over half the capacity."""
    waste = surplus = 0
    for residual in range(1, (capacity + 1) // 2):
        surplus += residual * (
            counts.get(residual, 0) - counts.get(capacity - residual, 0)
        )
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return waste


def count_packed_items(packing: Packing) -> Counter[int]:
    counts: Counter[int] = Counter()
    for pattern, copies in packing.items():
        for size in pattern:
            counts[size] += copies
    return counts


class _BinCompletionSearch:
    """Depth-first branch and bound over the bin patterns containing the largest remaining item."""

    def __init__(self, incumbent: Packing, capacity: int, steps: int):
        self._capacity, self._steps = capacity, steps
        self._left = dict(sorted(count_packed_items(incumbent).items()))
        self._total = sum(size * count for size, count in self._left.items())
        self._waste = 0
        self._adopt(incumbent)

    def run(self) -> Packing:
        stack = [self._branches()] if self._total else []
        path: list[tuple[BinPattern, int]] = []
        while stack and self._steps > 0:
            if len(path) == len(stack):
                pattern, copies = path.pop()
                self._use(pattern, -copies)
            if (branch := next(stack[-1], None)) is None:
                stack.pop()
                continue
            path.append(branch)
            self._use(*branch)
            if any(self._left.values()):
                stack.append(self._branches())
            elif self._slack() >= 0:
                packing = Packing()
                for pattern, copies in path:
                    packing[pattern] += copies
                self._adopt(packing)
        return self._best

    def _adopt(self, packing: Packing) -> None:
        self._best = packing
        self._allowed_waste = (packing.total() - 1) * self._capacity - self._total

    def _slack(self) -> int:
        """Return how much more space can be wasted while still improving on the incumbent."""
        return self._allowed_waste - self._waste

    def _use(self, pattern: BinPattern, copies: int) -> None:
        self._waste += copies * (self._capacity - sum(pattern))
        for size in pattern:
            self._left[size] -= copies

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns, fullest first, each with its maximum copies and then one."""
        if waste_lower_bound(self._left, self._capacity) > self._slack():
            self._steps -= len(self._left)
            return
        largest = next(size for size in reversed(self._left) if self._left[size])
        residual = self._capacity - largest
        candidates = {
            size: n - (size == largest)
            for size, n in self._left.items()
            if size <= residual
        }
        candidates = {size: count for size, count in candidates.items() if count}
        sums = _subset_sum_bitsets(candidates, residual)
        self._steps -= len(self._left) // 4 + len(candidates)
        for waste in range(residual + 1):
            if waste > self._slack():
                return
            for completion in self._subsets(candidates, sums, residual - waste):
                if not _is_dominated(completion, waste, candidates):
                    pattern = (largest, *completion)
                    max_copies = min(
                        self._left[size] // n for size, n in Counter(pattern).items()
                    )
                    yield from (
                        (pattern, copies)
                        for copies in sorted({max_copies, 1}, reverse=True)
                    )

    def _subsets(
        self, items: dict[int, int], sums: list[int], target: int
    ) -> Iterator[BinPattern]:
        """Yield the subsets of `items` that sum to `target`, those with larger items first."""
        sizes = list(items)
        stack = [(len(sizes), target, ())] if sums[-1] >> target & 1 else []
        while stack and self._steps > 0:
            self._steps -= 1
            size_idx, remaining, subset = stack.pop()
            if not remaining:
                self._steps -= len(sizes)
                yield subset
                continue
            size_idx = min(size_idx, bisect_left(sizes, remaining + 1)) - 1
            size = sizes[size_idx]
            for count in range(min(items[size], remaining // size) + 1):
                if sums[size_idx] >> (remaining - count * size) & 1:
                    stack.append(
                        (size_idx, remaining - count * size, subset + (size,) * count)
                    )


def _subset_sum_bitsets(items: dict[int, int], limit: int) -> list[int]:
    """Return bitsets where entry i has bit s set if items of the i smallest sizes can sum to s."""
    sums, mask = [1], (2 << limit) - 1
    for size, count in items.items():
        reachable = sums[-1]
        for _ in range(min(count, limit // size)):
            reachable |= reachable << size & mask
        sums.append(sums[-1] if reachable == sums[-1] else reachable)
    return sums


def _is_dominated(subset: BinPattern, waste: int, items: dict[int, int]) -> bool:
    """Return whether an unused item can be added, or can replace a smaller item or several items."""
    subset_sums, multi_item_sums = 1, 0
    for size in subset:
        multi_item_sums |= (subset_sums - 1) << size
        subset_sums |= subset_sums << size
    dominating = multi_item_sums
    for extra in range(1, waste + 1):
        dominating |= subset_sums << extra
    return any(
        dominating >> size & 1 and count > subset.count(size)
        for size, count in items.items()
    )
