"""Byte-level BPE tokenisation from a ranks file, backed by sentencepiece.

The vocabulary is serialised directly into a sentencepiece BPE model. Each byte maps to one
character, and each token to the piece made of those characters. A piece's score is its negated
rank, so sentencepiece merges the lowest rank first. No normalisation or training is involved.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from martwright.llm.batches import (
    TextFunction,
    to_binary_array,
    map_texts,
    get_text_buffers,
)
from martwright.llm.word_cache import WordCache

# GPT-2 style pre-tokenisation pattern: a token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b. These code points are all letters, which sentencepiece preserves.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Enum values from sentencepiece_model.proto.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2

_ROWS_PER_DECODE = 512


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenise the full `text` with a model from `load_model` and add the token ids as `ids`.

    A null or empty text yields no ids, and special tokens are treated as plain text. Rows are
    encoded independently, with no deduplication or shuffle. An existing `ids` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def create_encoder() -> TextFunction:
        return WordCache(_Codec(broadcast_model.value).encode_words).encode

    return docs.withColumn("ids", map_texts("text", "array<int>", create_encoder))


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode `ids` to bytes and add them as `decoded`, replacing any existing column of that name.

    The column is binary because a token sequence may end in the middle of a character. Null arrays
    and null ids decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(_Codec(broadcast_model.value).tokens(), pa.binary())
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE):
                ids = batch.slice(start, _ROWS_PER_DECODE).fill_null([])
                data, byte_offsets = get_text_buffers(
                    tokens.take(ids.flatten()).fill_null(b"")
                )
                row_offsets = ids.offsets.to_numpy()
                yield to_binary_array(data, byte_offsets[row_offsets - row_offsets[0]])

    return encoded.withColumn("decoded", decode("ids"))


def load_model(ranks_file: str | Path) -> bytes:
    """Build a sentencepiece model from a file with one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
        raise ValueError(f"the ranks in {ranks_file} must run from 0 without gaps")
    return serialise_model(
        [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
    )


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a ModelProto with ranks as piece ids. The required unknown piece comes last."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )

    pieces = [
        encode_piece(_bytes_to_chars(token), -float(rank), _NORMAL_PIECE)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(encode_piece("<unk>", 0.0, _UNKNOWN_PIECE))
    trainer_spec = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(pieces))
    # Fields 3 to 5 disable the dummy prefix, whitespace collapsing and whitespace escaping.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        b"".join(pieces)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser_spec)
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_TO_CHAR)[0]


class _Codec:
    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._pre_tokens = regex.compile(SPLIT_PATTERN).findall

    def tokens(self) -> list[bytes]:
        return [
            piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in self._ranks
        ]

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        # An in-vocabulary pre-token is encoded as one token, even if no merge sequence produces it.
        ranks = self._ranks
        pre_tokenised = [
            [_bytes_to_chars(part.encode()) for part in self._pre_tokens(word)]
            for word in words
        ]
        oov_parts = [
            part for parts in pre_tokenised for part in parts if part not in ranks
        ]
        oov_ids = iter(
            self._processor.encode(oov_parts, num_threads=1) if oov_parts else ()
        )
        for parts in pre_tokenised:
            ids = []
            for part in parts:
                ids += (ranks[part],) if part in ranks else next(oov_ids)
            yield ids
