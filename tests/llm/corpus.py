"""Helpers for building small test corpora. All texts and credentials are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n ",
    "x",
    "It's 2 o'clock; we'll  wait,\tor not.\r\n\r\n  Then: go!  ",
    "naïve café Ünïcode ß\u00a0\u00a0 x\u2003 \u3000 y\u0085 z \x1c\x1f \x00 \ufeff",
    "日本語のテキスト、空白なし。🙂🙂 👩\u200d👩\u200d👧 e\u0301",
    "a <|endoftext|> b<|endoftext|>. <unk> ▁",
]


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*names.split(), "a.b"])
    )


def sample_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]
