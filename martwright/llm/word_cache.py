"""A word-level cache that tokenizes each distinct word once.

The byte-level BPE split pattern never joins a visible character to the whitespace after it, or a
letter to a punctuation mark. A text can therefore be split into words at those boundaries, and
its token ids are the concatenation of the words' ids.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from martwright.llm.batches import to_binary_array, compute_offsets, get_text_buffers

# A task clears its cache once the estimated memory usage exceeds this limit.
_CACHE_BYTES = 96 * 1024 * 1024
_ENTRY_BYTES = 140

# Punctuation split off from words, so a word at the end of a sentence hits the same cache entry.
PUNCTUATION = ".,"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def vocabulary_path(name: str, vocab_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `vocab_dir`, which defaults to $TOKENIZER_DIR."""
    vocab_dir = vocab_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(vocab_dir, name)


class WordCache:
    """Encodes full texts by caching the token ids that `encode_words` returns for each word."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(texts)
        boundaries = _word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def _ids_of(self, words: np.ndarray) -> pa.ListArray:
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encode_words([word.decode() for word in words[cache_misses]])
        for i, word, ids in zip(
            cache_misses, words[cache_misses], encoded, strict=True
        ):
            packed_ids[i] = self._known[word] = array("i", ids).tobytes()
            self._bytes += _ENTRY_BYTES + len(word) + 4 * len(ids)
        values = np.frombuffer(b"".join(packed_ids), np.int32)
        return pa.ListArray.from_arrays(compute_offsets(packed_ids) // 4, values)


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of safe split points within each text."""
    separators = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    after_non_ascii = separators[data[separators - 1] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators] = True
    is_boundary[
        after_non_ascii[np.isin(data[after_non_ascii - 2], _WIDE_SPACE_BYTES)]
    ] = False
    for punct_byte in PUNCTUATION.encode():
        positions = np.flatnonzero(data[1:] == punct_byte) + 1
        is_boundary[positions] = (data[positions - 1] >= ord("a")) & (
            data[positions - 1] <= ord("z")
        )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
