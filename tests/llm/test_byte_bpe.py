import base64
import hashlib
import random

import pytest
import sentencepiece
import tiktoken

from martwright.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    load_model,
    serialise_model,
)
from martwright.llm.queries import RANKS_FILE, token_round_trip
from martwright.llm.word_cache import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return load_model(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(bytes.split, vocabulary_path(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    codec = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: codec.encode_ordinary(text or "")


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, model, expected_ids
):
    rng = random.Random(1)
    alphabet = [*"aeZ19's.,! \n\t\r\x0b\x1c\x85é’、中", "  ", "'ll"]
    alphabet += "\xa0\u1680\u2003\u2028\u205f\u3000"
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=60)) for _ in range(3_000)
    ]
    texts += ["ab" * 20_000, " " * 5_000, "many words, " * 300_000]
    input_rows = [*enumerate(texts), (4, texts[4]), (4, "another"), (None, "no id")]
    docs_df = with_conflicting_columns(make_documents(spark, input_rows), "ids decoded")
    actual = decode_ids(encode_texts(docs_df, model), model).toArrow().to_pylist()
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(
        input_rows
    )
    for row in actual:
        assert row["ids"] == expected_ids(row["text"]), row["text"]
        assert row["decoded"] == (row["text"] or "").encode()


def test_model_merges_by_rank_and_preserves_whitespace(spark):
    model = serialise_model([*SINGLE_BYTES, b"bc", b"ab", b"  ", b"xyz"])
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [processor.get_score(rank) for rank in (256, 257)] == [-256, -257]
    encoded_df = encode_texts(
        make_documents(spark, enumerate(["abc", "ab   ", "xyz", "xyzz"])), model
    )
    assert rows(encoded_df, "doc_id", "ids") == [
        (0, [97, 256]),
        (1, [257, 258, 32]),
        (2, [259]),
        (3, [120, 121, 122, 122]),
    ]


def test_decoding_skips_nulls_and_preserves_partial_utf8(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [97, None, 0xC3])], "n int, ids array<int>"
    )
    decoded_df = decode_ids(ids_df, serialise_model(SINGLE_BYTES))
    assert rows(decoded_df, "n", "decoded") == [(1, b""), (2, b"a\xc3")]


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        serialise_model(SINGLE_BYTES[1:])


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_ids(encode_texts(make_documents(spark, []), model), model).collect()
        == []
    )


def test_sample_digests_match_reference(spark, sample, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text or ""),
        )

    actual = rows(token_round_trip(spark, sample))
    assert actual == sort_rows(build_expected_row(*row) for row in sample_rows(sample))
