"""The two feature views used for co-training: document content and document metadata."""

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_count,
)

from martwright.llm.batches import (
    to_binary_array,
    map_texts,
    get_text_buffers,
    window_hashes,
)
from martwright.llm.documents import text_or_empty
from martwright.llm.logistic import LinearModel
from martwright.llm.shingles import sorted_distinct, word_hashes

# Byte classes. Non-ASCII bytes count as lowercase letters, and other unlisted bytes as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r\n",
    ".,;:'\"",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_BUCKETS = 128
_METADATA_BUCKETS = 256

# Content features range from 0 to this value, which sets how strongly their weights are regularized.
_FEATURE_SCALE = 4


class ContentView:
    """Full-text features: byte-class bigrams, hashed words and repetition statistics."""

    name = "content"
    width = _NUM_BYTE_CLASSES**2 + _WORD_BUCKETS + 5

    def features(self) -> Column:
        return map_texts("text", "binary", lambda: _content_features)

    def matrix(self, features: pa.Array) -> np.ndarray:
        return get_text_buffers(features)[0].view("<f2").reshape(-1, self.width)

    def log_odds(self, model: LinearModel, precomputed: Column | None = None) -> Column:
        """Return the model's log-odds for each row, using `precomputed` features if given."""

        def predict(features: pa.Array) -> pa.Array:
            return pa.array(
                (self.matrix(features) * model.weights).sum(axis=1) + model.offset
            )

        if precomputed is not None:
            return arrow_udf(predict, "double")(precomputed)
        return map_texts(
            "text", "double", lambda: lambda texts: predict(_content_features(texts))
        )


class MetadataView:
    """Hashed categorical features that describe a page without using its words."""

    name = "metadata"
    width = _METADATA_BUCKETS

    def __init__(self, categories: Sequence[Column]):
        self._categories = categories

    def features(self) -> Column:
        hashes = (
            F.hash(lit(i), column.cast("string"))
            for i, column in enumerate(self._categories)
        )
        return array(*(pmod(value, lit(self.width)) for value in hashes))

    def matrix(self, features: pa.Array) -> np.ndarray:
        counts = np.zeros((len(features), self.width), np.float16)
        rows = np.repeat(np.arange(len(features)), len(self._categories))
        np.add.at(counts, (rows, features.flatten().to_numpy()), 1)
        return counts

    def log_odds(self, model: LinearModel, precomputed: Column | None = None) -> Column:
        features = self.features() if precomputed is None else precomputed
        weights = lit(model.weights)
        return aggregate(
            features, lit(model.offset), lambda acc, bucket: acc + weights[bucket]
        )


def page_metadata() -> list[Column]:
    """Return `source`, `lang`, and log-scale buckets of declared `n_chars` and mean line length."""
    num_chars = greatest(col("n_chars").cast("double"), lit(0.0))
    num_lines = regexp_count(text_or_empty(), lit("\n")) + 1
    buckets = (
        floor(2 * log1p(length)) for length in (num_chars, num_chars / num_lines)
    )
    return [col("source"), col("lang"), *buckets]


def _content_features(texts: pa.Array) -> pa.Array:
    class_lookup = np.full(256, _NUM_BYTE_CLASSES - 1, np.uint8)
    class_lookup[128:] = 0
    for class_id, characters in enumerate(_BYTE_CLASSES):
        class_lookup[list(characters.encode())] = class_id
    data, offsets = get_text_buffers(texts)
    byte_classes = class_lookup[data]
    rows = [
        _extract_text_features(byte_classes[start:end], words)
        for (start, end), words in zip(pairwise(offsets), word_hashes(texts))
    ]
    features = (_FEATURE_SCALE * np.sqrt(rows)).astype("<f2")
    return to_binary_array(features, np.arange(len(rows) + 1) * features.strides[0])


def _extract_text_features(byte_classes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return features normalized to [0, 1], so that texts of different lengths are comparable."""
    bigram_counts = np.bincount(
        byte_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes[1:],
        minlength=_NUM_BYTE_CLASSES**2,
    )
    bucket_counts = np.bincount(
        (words % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
    )
    shingles = window_hashes(words, 3)
    repetition = [
        bucket_counts.max(),
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(words[2:] == words[:-2]),
        len(words) - len(sorted_distinct(words)),
        len(shingles) - len(sorted_distinct(shingles)),
    ]
    word_features = np.append(bucket_counts, repetition) / max(len(words), 1)
    return np.append(bigram_counts / max(len(byte_classes), 1), word_features)
