"""Column functions that process text as Arrow arrays, in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from martwright.llm.documents import text_or_empty

# A task's working memory is a small multiple of this, or of its longest text.
SLICE_BYTES = 2 * 1024 * 1024

TextFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    text: str | Column, return_type: str, make_transform: Callable[[], TextFunction]
) -> Column:
    """Map each text to a value of `return_type`. `make_transform` is called once per task.

    The transform receives null texts as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """

    @arrow_udf(return_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            yield from map(transform, _slice_batch(batch))

    return transform_batches(make_valid_utf8(text_or_empty(text)))


def _slice_batch(texts: pa.Array) -> Iterator[pa.Array]:
    _, offsets = get_text_buffers(texts)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    return (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes, and the start offsets plus a final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def compute_offsets(parts: Sequence) -> np.ndarray:
    """Return each part's start offset after concatenation, plus a final end offset."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate([[0], lengths.cumsum()])


def to_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(compute_offsets(parts), np.concatenate(parts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values. Shorter non-empty input gives one hash."""
    window_size = min(window_size, len(values))
    num_windows = len(values) - window_size + 1 if window_size else 0
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)
