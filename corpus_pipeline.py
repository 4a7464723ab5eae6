"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns, including any extra ones regardless of name, and update `n_chars` wherever the text has
changed. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from martwright.llm.documents import read_table, temp_column_name, text_or_empty
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.line_dedup import dedup_lines
from martwright.llm.quality import train_quality_model
from martwright.llm.queries import MIN_QUALITY, packing_manifest
from martwright.llm.secret_scan import find_secrets, masked
from martwright.storage.workspace import Scratch, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on `docs` and the labels in `sf_dir`.

    Null text is scored as empty text, and duplicate rows get the same score. The threshold of 0.5
    is inclusive. Without labels, every document scores exactly 0.5 and is kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.scores()["combined"] >= MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    Texts that were already null or blank are kept. Rows with the same id and text get the same
    result.
    """
    removed_count_col = temp_column_name()
    is_changed = col(removed_count_col) > 0
    return (
        dedup_lines(docs, output=removed_count_col)
        .where(~is_changed | text_or_empty().rlike(r"[^ \t\r\n]"))
        .withColumn("n_chars", _updated_char_count(is_changed))
        .drop(removed_count_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact and near duplicates, choosing the lowest id (nulls last).

    Texts without words are not grouped and are kept. Rows with the same id and text are kept once.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows. Null texts and texts without secrets are unchanged."""
    secrets_col = temp_column_name()
    return (
        find_secrets(docs, output=secrets_col)
        .withColumn("text", masked(col("text").cast("string"), col(secrets_col)))
        .withColumn("n_chars", _updated_char_count(size(secrets_col) > 0))
        .drop(secrets_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences. Null or empty text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))


def _updated_char_count(is_changed: Column) -> Column:
    return when(is_changed, length("text")).otherwise(col("n_chars"))
