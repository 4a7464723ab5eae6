"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Spark tokenizes and chunks the documents and counts the chunks of each length. Bin completion turns
that histogram, which has at most one entry per length, into a packing plan. The n-th chunk of a
given length gets the plan's n-th slot for that length, so packing is global across the corpus.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from martwright.llm.batches import (
    TextFunction,
    to_binary_array,
    map_texts,
    compute_offsets,
)
from martwright.llm.bin_completion import MAX_SEARCH_STEPS, Packing, pack_bins
from martwright.llm.documents import temp_column_name, join_results
from martwright.llm.expressions import let
from martwright.llm.word_cache import PUNCTUATION, WordCache
from martwright.operators.running import add_running_measures_by_slice, sum_before
from martwright.storage.workspace import materialize

_ID_BYTES = 4
_WORDS_PER_CALL = 512
_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "places",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into chunks of up to `capacity` tokens.

    Returns `doc_id`, the chunk index `piece`, its `start` and `length` in tokens, and its `ids` as
    little-endian unsigned 32-bit integers. Only a document's first chunk can be short. Null or
    empty text yields just the end token. Each row is a separate document, even if its id is
    duplicated or null; other columns are ignored.
    """

    def split_into_chunks(ids: Column) -> Column:
        num_tokens = (F.length(ids) / _ID_BYTES).cast("int")
        ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
        return transform(ends, lambda end, index: build_chunk(ids, end, index))

    def build_chunk(ids: Column, end: Column, index: Column) -> Column:
        length = least(end, lit(capacity))
        return struct(
            index.alias("piece"),
            (end - length).cast("long").alias("start"),
            length.cast("long").alias("length"),
            substring(ids, (end - length) * _ID_BYTES + 1, length * _ID_BYTES).alias(
                "ids"
            ),
        )

    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    by_word = _has_gpt2_pretokenizer(tokenizer_json)

    def init_encoder() -> TextFunction:
        encode = _build_encoder(broadcast_json.value, by_word)
        return lambda texts: _append_end_token(encode(texts), end_id)

    encoded = docs.select(
        "doc_id", map_texts("text", "binary", init_encoder).alias("ids")
    )
    return encoded.select("doc_id", inline_outer(let(col("ids"), split_into_chunks)))


def assign_sequences(
    chunks: DataFrame,
    capacity: int,
    order_by: Sequence[str] = ("doc_id", "piece"),
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length` (1 to `capacity`).

    Sequences are numbered from 0 and have no gaps. Rows of equal length get slots in `order_by`
    order, and duplicate rows each get their own slot. Existing `sequence_id` and `offset` columns
    are replaced; all others are preserved. `search_steps` limits the search for a packing better
    than best fit; all rows are assigned regardless of its value. Empty input yields no sequences,
    and a null or out-of-range length raises ValueError.
    """
    row_id_col = temp_column_name()
    chunks = materialize(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    is_valid_length = col("length").between(1, capacity)
    counts = dict(
        chunks.groupBy(when(is_valid_length, col("length"))).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    runs = np.array(list(_runs(pack_bins(counts, capacity, search_steps))), np.int64)
    plan = pa.table(list(runs.reshape(-1, len(_PLAN_COLUMNS)).T), _PLAN_COLUMNS)
    ranked = add_running_measures_by_slice(
        chunks.select(
            row_id_col, "length", struct(*order_by, row_id_col).alias("order")
        ),
        ["length"],
        ["order"],
        {"rank": sum_before(lit(1))},
    )
    slot = col("rank") - col("first_rank")
    assignments = (
        ranked.join(broadcast(chunks.sparkSession.createDataFrame(plan)), "length")
        .where((slot >= 0) & (slot < col("places")))
        .select(
            row_id_col,
            (col("first_sequence") + floor(slot / col("per_sequence"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )
    return join_results(
        chunks,
        col(row_id_col),
        materialize(assignments),
        lambda result: {
            "sequence_id": result["sequence_id"],
            "offset": result["offset"],
        },
    ).drop(row_id_col)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `doc_ids` and chunk `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _runs(packing: Packing) -> Iterator[tuple[int, ...]]:
    """Yield the slot range for each length in each bin pattern, as rows of `_PLAN_COLUMNS`."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, num_bins in sorted(packing.items(), reverse=True):
        offset = 0
        for length, per_bin in Counter(pattern).items():
            yield length, next_rank[
                length
            ], per_bin * num_bins, per_bin, sequence_id, offset
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins


def _has_gpt2_pretokenizer(tokenizer_json: str) -> bool:
    """Check for GPT-2-style pre-tokenization, which allows text to be encoded word by word."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{PUNCTUATION}]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _build_encoder(tokenizer_json: str, by_word: bool) -> TextFunction:
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    if not by_word:
        return encode_texts

    # Byte-level tokens have one character per byte, so token lengths locate the word boundaries.
    token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_bytes[token_id] = len(token)
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(added_token.content.encode())

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            [encoded] = tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids, byte_offsets = encoded.ids, compute_offsets(
                [word.encode() for word in batch]
            )
            starts = token_bytes[ids].cumsum().searchsorted(byte_offsets, side="right")
            yield from (ids[start:end] for start, end in pairwise(starts.tolist()))

    return WordCache(encode_words).encode


def _append_end_token(ids: pa.ListArray, end_id: int) -> pa.Array:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    return to_binary_array(values, (offsets + np.arange(len(offsets))) * _ID_BYTES)
