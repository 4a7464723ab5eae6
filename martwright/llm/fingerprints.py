"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each k-mer is tagged with its occurrence number so that repeated k-mers are distinct. Each hash
function selects the few k-mers with the smallest hashes, and these are hashed together in text
order. Two signatures match at a position only if both texts contain the selected k-mers in the
same order, so reordered passages count as edits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lower, lpad, size, transform, zip_with

from martwright.llm.batches import to_list_array, map_texts, mix64, window_hashes

# Compute hashes in batches of about this many values so that they fit in the CPU cache.
_VALUES_PER_BATCH = 128 * 1024


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `places` hashes, each over `selected` k-mers of `k` code points."""

    k: int = 6
    selected: int = 2
    places: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.k, self.selected, self.places) < 1:
            raise ValueError("k, selected and places must be positive")

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        seeds = np.arange(self.places, dtype=np.uint64) + np.uint64(
            self.seed * self.places + 1
        )
        multipliers = mix64(seeds).astype(np.uint32)[:, None] | 1
        return to_list_array(
            [self._signature(text, multipliers) for text in texts.to_pylist()]
        )

    def _signature(self, text: str, multipliers: np.ndarray) -> np.ndarray:
        signature = np.zeros(self.places, np.uint64)
        if text:
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            kmers = window_hashes(code_points, self.k)
            hashes, positions = _hash_kmer_occurrences(kmers)
            selected = positions[
                _bottom_k_indices(hashes, multipliers, min(self.selected, len(kmers)))
            ]
            for position in np.sort(selected, axis=0):
                signature = mix64(signature + kmers[position])
        return signature.astype(np.int32)


def fingerprint(text: str | Column, hasher: OrderMinHash = OrderMinHash()) -> Column:
    """Compute the Order MinHash signature of the full text as an integer array.

    The signature depends only on the text, so identical texts and duplicate rows get the same
    signature. A text shorter than k is treated as one k-mer. Null and empty texts yield all zeros.
    """
    return map_texts(text, "array<int>", lambda: hasher.signatures)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching positions: 1 for identical texts, 0 for unrelated ones."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per hash."""
    digits = transform(
        signature, lambda n: F.hex(n.cast("long").bitwiseAND(0xFFFFFFFF))
    )
    return lower(array_join(transform(digits, lambda part: lpad(part, 8, "0")), ""))


def _hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hash and the text position of each (k-mer, occurrence number) pair."""
    # Pack the position into the low bits so that a single sort groups each k-mer's occurrences.
    indices = np.arange(len(kmers), dtype=np.uint64)
    position_mask = np.uint64(2**26 - 1 if len(kmers) <= 2**26 else 2**32 - 1)
    sorted_keys = np.sort(kmers & ~position_mask | indices)
    sorted_kmers = sorted_keys & ~position_mask
    run_starts = indices.copy()
    run_starts[1:] *= sorted_kmers[1:] != sorted_kmers[:-1]
    occurrence = indices - np.maximum.accumulate(run_starts)
    return (
        mix64(sorted_kmers | occurrence).astype(np.uint32),
        sorted_keys & position_mask,
    )


def _bottom_k_indices(
    values: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` values with the smallest hashes, one column per multiplier."""
    indices = np.empty((k, len(multipliers)), np.intp)
    batch_size = max(1, _VALUES_PER_BATCH // len(values))
    for start in range(0, len(multipliers), batch_size):
        hashes = multipliers[start : start + batch_size] * values
        for min_indices in indices[:, start : start + batch_size]:
            hashes.argmin(axis=1, out=min_indices)
            hashes[np.arange(len(hashes)), min_indices] = 0xFFFFFFFF
    return indices
