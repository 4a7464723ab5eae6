"""Intermediate results written to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.storage.files import OwnedDirectory, HadoopPath

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which must be configured on a cluster.

    A local session falls back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="martwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path in the shared directory, for jobs with no explicit target."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back. The files are deleted on application exit.

    Unlike a checkpoint, a Parquet table gives Spark size statistics for planning downstream
    joins, and it supports column pruning.
    """
    scratch_dir = _create_scratch_dir(df.sparkSession)
    scratch_dir.remove_at_exit()
    return _written(df, scratch_dir)


class Scratch:
    """Context manager that materializes temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> Scratch:
        self._folder = _create_scratch_dir(self._spark)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        return _written(df, self._folder)


def _create_scratch_dir(spark: SparkSession) -> OwnedDirectory:
    return HadoopPath(spark, get_shared_dir(spark)).make_child("scratch")


def _written(df: DataFrame, scratch_dir: OwnedDirectory) -> DataFrame:
    path = f"{scratch_dir}/rows-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
