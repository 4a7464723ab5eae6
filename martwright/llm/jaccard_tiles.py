"""Candidate filtering and Jaccard verification within one bounded tile of shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martwright.llm.batches import mix64


@dataclass(frozen=True)
class JaccardConfig:
    """Sets of `words`-word shingles match if their Jaccard similarity is at least `percent`%.

    A pair is verified only if its prefixes overlap under each of `orders` random global orderings.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum number of shingles a set of this size shares with any match."""
        return (size * self.percent + 99) // 100

    def prefix_size(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the prefix length within which matching sets overlap under any global ordering."""
        return size - self.least_overlap(size) + 1


class Tile:
    """Shingle sets stored as bitsets and indexed by row number."""

    def __init__(self, shingle_sets: pa.ListArray, config: JaccardConfig):
        self._similarity = config
        self._sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        self._owners = np.repeat(np.arange(len(shingle_sets)), self._sizes)
        self._shingles = shingle_sets.flatten().to_numpy().view(np.uint64)
        _, inverse, counts = np.unique(
            self._shingles, return_inverse=True, return_counts=True
        )
        # A shingle that occurs in only one set is in no intersection, so it needs no bit.
        self._is_shared = (counts > 1)[inverse]
        self._columns = np.cumsum(counts > 1)[inverse]
        self._members = self._bits(self._is_shared)
        self._prefixes = [self._prefix_bits(order) for order in range(config.orders)]

    def partners(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the rows in `candidates` whose similarity to `row` meets the threshold."""
        size = self._sizes[row]
        percent = self._similarity.percent
        smaller, larger = (
            op(self._sizes[candidates], size) for op in (np.minimum, np.maximum)
        )
        candidates = candidates[100 * smaller >= percent * larger]
        for prefixes in self._prefixes:
            candidates = candidates[_intersection_sizes(prefixes, row, candidates) > 0]
        overlap = _intersection_sizes(self._members, row, candidates)
        return candidates[
            100 * overlap >= percent * (size + self._sizes[candidates] - overlap)
        ]

    def components(self, initial_labels: np.ndarray) -> np.ndarray:
        """Merge matching rows' components under the smallest label, skipping same-label pairs."""
        labels = initial_labels.copy()
        for row in range(len(labels) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            if len(candidates) and len(matches := self.partners(row, candidates)):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _prefix_bits(self, order: int) -> np.ndarray:
        indices = np.lexsort(
            (mix64(self._shingles + np.uint64(order + 1)), self._owners)
        )
        rank = np.empty(len(indices), np.int64)
        rank[indices] = (
            np.arange(len(indices)) - (self._sizes.cumsum() - self._sizes)[self._owners]
        )
        in_prefix = rank < self._similarity.prefix_size(self._sizes)[self._owners]
        return self._bits(in_prefix & self._is_shared)

    def _bits(self, mask: np.ndarray) -> np.ndarray:
        used_columns, columns = np.unique(self._columns[mask], return_inverse=True)
        bits = np.zeros((len(self._sizes), len(used_columns) // 64 + 1), np.uint64)
        bit_values = np.uint64(1) << (columns % 64).astype(np.uint64)
        np.bitwise_or.at(bits, (self._owners[mask], columns // 64), bit_values)
        return bits


def _intersection_sizes(
    bits: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(bits[candidates] & bits[row]).sum(axis=1, dtype=np.int64)
