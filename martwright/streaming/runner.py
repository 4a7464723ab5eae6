"""Helpers for reading source tables as streams and processing them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import TABLES, Sources
from martwright.storage import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    Without an `interval` (e.g. '5 minutes'), a job processes all available files and returns;
    with one, it runs until stopped. The `files_per_batch` limit applies per table.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def stream_sources(spark: SparkSession, base_dir: str, trigger: Pace) -> Sources:
    """Read the append-only Parquet tables as streams and the rest as static DataFrames."""
    static = Sources.from_folder(spark, str(base_dir))

    def load(name: str) -> DataFrame:
        table = TABLES[name]
        if not table.time_column:
            return static.stored(name)
        # By default, Spark ignores files more than a week older than the latest file.
        reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
        if trigger.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
        # Use a glob pattern so the path can be either a single file or a directory.
        return reader.parquet(f"{base_dir}/{{{name}.parquet}}")

    return Sources(load)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Check if this batch is already committed. Spark replays an interrupted batch on restart."""
    return table.progress == batch_progress(batch_id)


def batch_progress(batch_id: int) -> dict[str, int]:
    return {"batch": batch_id}


def run_stream(
    df: DataFrame,
    sink: StoredTable,
    batch_fn: Callable[[DataFrame, int], None],
    trigger: Pace,
) -> None:
    """Call `batch_fn` with each micro-batch of `df` and its ID, checkpointing under `sink`."""
    writer = df.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", f"{sink.path}/_offsets"
    )
    if trigger.interval:
        writer = writer.trigger(processingTime=trigger.interval)
    else:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()
