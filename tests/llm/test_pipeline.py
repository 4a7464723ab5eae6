import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm.queries import TOKENIZER_FILE
from martwright.llm.word_cache import vocabulary_path
from martwright.storage import materialize
from tests.llm.corpus import with_conflicting_columns, words
from tests.support.compare import sort_rows, rows

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_input_tables(texts, labels):
        input_rows = [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts
        ]
        docs_df = with_conflicting_columns(
            spark.createDataFrame(input_rows, DOCUMENTS_DDL),
            "n_removed secrets doc score",
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_input_tables


def test_each_stage_applies_changes_and_preserves_clean_and_edge_case_rows(
    spark, folder_of
):
    # The texts and the password are synthetic test data.
    rng = random.Random(1)
    clean = {n: " ".join(words(rng, 120)) for n in range(40)}
    clean |= {
        40: None,
        41: "",
        42: " ".join(words(rng, 100_000)),
        None: " ".join(words(rng, 99)),
    }
    spam = {n: f"BUY!! NOW{n}!! " * 60 for n in range(100, 120)}
    unique_line, base_text = (" ".join(words(rng, 120)) for _ in range(2))
    dirty = {
        200: clean[1],
        201: f"{clean[2]}\n{unique_line}",
        202: f"{clean[3]} and a little more",
    }
    dirty[203] = f"{base_text} password=abc123xyz"
    labels = [(n, 1) for n in range(20, 42)] + [(n, 0) for n in range(100, 112)]
    input_dir = folder_of([*(clean | spam | dirty).items(), (5, clean[5])], labels)

    docs_df, texts = (
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        clean | spam | dirty,
    )
    expected_dtypes = docs_df.dtypes
    masked = {203: f"{base_text} password=<SECRET>"}
    stage_changes = [(spam, {}), ([200], {201: unique_line}), ([202], {}), ([], masked)]
    for stage_idx, ((_, stage), (dropped_ids, updates)) in enumerate(
        zip(corpus_pipeline.STAGES, stage_changes)
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updates
        expected = [*texts.items(), *[(5, clean[5])] * (stage_idx < 2)]
        assert docs_df.dtypes == expected_dtypes
        assert rows(docs_df, "doc_id", "text", "n_chars", "secrets") == sort_rows(
            (doc_id, text, len(text or ""), "extra") for doc_id, text in expected
        )

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    assert {doc_id for (doc_id,) in rows(chunks_df, "doc_id")} == texts.keys()
    ids = (
        Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE))).encode(texts[203]).ids
    )
    checksum = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
    assert rows(chunks_df.where("doc_id = 203"), "ids_crc32") == [(checksum,)]


def test_empty_input_returns_no_chunks(spark, folder_of):
    chunks_df = corpus_pipeline.run(spark, folder_of([], []))
    assert chunks_df.collect() == [] and "sequence_id" in chunks_df.columns
