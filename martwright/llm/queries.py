"""Queries that run each operator with its production settings on a directory of corpus tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from martwright.llm.byte_bpe import decode_ids, encode_texts, load_model
from martwright.llm.documents import read_table
from martwright.llm.html_extraction import extract_main_text
from martwright.llm.jaccard_join import near_duplicate_groups
from martwright.llm.line_dedup import dedup_lines
from martwright.llm.neighbours import nearest_neighbours
from martwright.llm.packing import tokenize_and_chunk, assign_sequences
from martwright.llm.quality import score_documents
from martwright.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from martwright.llm.sharding import assign_shards
from martwright.llm.word_cache import vocabulary_path

MIN_QUALITY = 0.5
NEIGHBOURS, QUERY_ID_STEP = 5, 50
SHARDS = 40
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one edit of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, with a `keep` flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id",
        col("scores.content").alias("content_score"),
        col("scores.metadata").alias("metadata_score"),
        col("scores.combined").alias("score"),
        (col("scores.combined") >= MIN_QUALITY).alias("keep"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret `spans`, with counts and a digest for the base rules.

    Base rule spans cover the whole match, so the span of an assignment starts at its keyword.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours, among all embeddings, for each id that is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes, co-locating identical texts.

    `law` names the balancing metric. Adding a shard requires a full repack, so `grown_shard` is
    always null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    model = load_model(vocabulary_path(RANKS_FILE, vocab_dir))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", "ids"
    )
    return decode_ids(encoded, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group, linking texts that share 80% of their 5-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 1024-token sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"), vocab_dir)


def packing_manifest(docs: DataFrame, vocab_dir: str | None = None) -> DataFrame:
    """Return the sequence assignment and token id checksum of each chunk of `docs`."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, vocab_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return assign_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
