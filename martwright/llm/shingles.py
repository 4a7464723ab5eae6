"""64-bit hashing of words and word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.batches import window_hashes


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's word hashes in order, lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    # Leading or trailing whitespace produces empty words, which must be filtered out.
    indices = words.indices.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy().astype(bool)[indices]
    hashes = hashes[indices]
    for start, end in pairwise(word_lists.offsets.to_pylist()):
        yield hashes[start:end][is_word[start:end]]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes, sorted as signed integers.

    A text with fewer words yields a single shingle of all of them; one with no words yields none.
    """
    return [
        sorted_distinct(window_hashes(words, width).view(np.int64))
        for words in word_hashes(texts)
    ]
