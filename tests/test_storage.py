"""Tests for stored tables and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from martwright.storage import Scratch, StoredTable, checkpoint, materialize
from martwright.storage.commits import ConcurrentWriteError
from martwright.storage.ranges import id_range_expr
from martwright.storage.table import GRACE_WRITES
from martwright.storage.workspace import SHARED_DIR_CONFIG_KEY, get_shared_dir
from tests.support.compare import sort_rows, rows

DDL = "key string, part string not null, value int not null"


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def merge_all(table, changed, progress=None):
    table.merge(changed, changed, progress)


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(
        records, DDL.replace(" not null", "")
    ).coalesce(1)


@pytest.fixture
def table(spark, target):
    schema = StructType.fromDDL(DDL)
    return StoredTable.create_if_missing(
        spark, target, schema, ["key"], range_by=id_range_expr("key")
    )


def test_new_table_is_empty_with_declared_schema(table):
    assert table.is_new
    assert table.read().dtypes == [
        ("key", "string"),
        ("part", "string"),
        ("value", "int"),
    ]
    assert table.read().isEmpty()


def test_read_raises_on_missing_table(spark, target):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, target).read()


def test_create_if_missing_raises_on_schema_mismatch(spark, table, target):
    with pytest.raises(ValueError, match="another schema"):
        StoredTable.create_if_missing(
            spark, target, StructType.fromDDL("key string"), ["key"]
        )


def test_replace_preserves_snapshot_for_existing_readers(table, frame):
    table.replace(frame(("a", "x", 1)))
    snapshot_df = table.read()
    snapshot_folders = table.folders
    table.replace(frame(("b", "x", 2)))
    assert rows(table.read()) == [("b", "x", 2)]
    assert rows(snapshot_df) == [("a", "x", 1)]
    assert table.unused_folders() == snapshot_folders


@pytest.mark.parametrize("write", [StoredTable.replace, merge_all])
def test_failed_write_leaves_rows_and_progress_unchanged(
    spark, table, target, frame, write
):
    table.replace(frame(("a", "x", 1)), progress={"load": 1})
    with pytest.raises(PySparkException, match="value must not be null"):
        write(table, frame(("a", "x", 2), ("b", "x", None)), progress={"load": 2})
    reopened = StoredTable(spark, target)
    assert (rows(reopened.read()), reopened.progress) == ([("a", "x", 1)], {"load": 1})


def test_merge_upserts_and_deletes_all_rows_per_key(table, frame):
    merge_all(table, frame(*((key, "x", 1) for key in ("a", "a", "b", "c", None))))
    updates_df = frame(("a", "z", 2), (None, "x", 2), ("d", "x", 2))
    table.merge(updates_df, keys=updates_df.union(frame(("b", "", 0))))
    assert rows(table.read()) == [
        (None, "x", 2),
        ("a", "z", 2),
        ("c", "x", 1),
        ("d", "x", 2),
    ]


def test_lookup_is_consistent_with_full_scan(table, frame, any_scale):
    table.replace(
        frame(
            ("a", "x", 1), ("b", "x", 1), ("c", "x", 1), ("d", "x", 1), (None, "x", 1)
        )
    )
    table.merge(
        frame(("a", "y", 2), ("a", "z", 2)), keys=frame(("a", "", 0), ("b", "", 0))
    )
    keys = materialize(
        frame(*((key, "", 0) for key in ("a", "b", "c", "unknown", None)))
    )
    assert rows(table.lookup(keys)) == [
        (None, "x", 1),
        ("a", "y", 2),
        ("a", "z", 2),
        ("c", "x", 1),
    ]


def test_small_merges_rewrite_one_folder_and_clean_up_old_versions(
    spark, table, frame, capsys
):
    expected = {str(i): 0 for i in range(30_000)}
    table.replace(frame(*((key, "x", value) for key, value in expected.items())))
    initial_folders = set(table.folders)
    for step in range(1, GRACE_WRITES + 4):
        # Each step deletes one key; every second deleted key is reinserted in the next step.
        deleted = str(step)
        added = str(step - 1 if step % 2 else 40 + step)
        table.merge(
            frame((added, "x", step)),
            frame((added, "", 0), (deleted, "", 0)),
            {"at": step},
        )
        del expected[deleted]
        expected[added] = step

    assert len(initial_folders) > 20 and len(initial_folders - set(table.folders)) == 1
    assert len(table.unused_folders()) == GRACE_WRITES
    assert StoredTable(spark, table.path).progress == {"at": GRACE_WRITES + 3}
    table.publish("published_ranges")
    for df in (
        table.read(),
        spark.read.parquet(*table.folders),
        spark.table("published_ranges"),
    ):
        assert rows(df, "key", "value") == sort_rows(expected.items())
    table.read().explain()
    assert "Join" not in capsys.readouterr().out


def test_empty_table_can_be_published(spark, table):
    table.publish("published_nothing")
    view = spark.table("published_nothing")
    assert view.dtypes == table.read().dtypes and view.isEmpty()


def test_concurrent_write_fails_for_slower_writer(
    spark, table, target, frame, monkeypatch
):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        StoredTable(spark, target).replace(frame(("faster", "x", 1)))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        table.replace(frame(("slower", "x", 1)))
    assert rows(table.read(), "key") == [("faster",)]


def test_partition_values_round_trip_through_table_and_view(spark, target, frame):
    table = StoredTable.create_if_missing(
        spark, target, StructType.fromDDL(DDL), ["key"], ["part"]
    )
    table.replace(frame(("a", "202106", 1), ("b", "", 1)))
    merge_all(table, frame(("c", "202107", 2)))
    expected = [("a", "202106", 1), ("b", "", 1), ("c", "202107", 2)]
    assert rows(table.read()) == expected
    table.publish("published_parts")
    assert rows(spark.table("published_parts")) == expected


def test_scratch_cleanup_deletes_only_scratch_tables(spark):
    materialized_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        [file] = scratch.keep(spark.range(1).coalesce(1)).inputFiles()
        assert to_local_path(file).is_relative_to(to_local_path(get_shared_dir(spark)))
    assert not to_local_path(file).exists()
    assert materialized_df.count() == 3


def test_checkpoint_is_written_to_shared_dir(spark):
    checkpoint_dir = to_local_path(spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_requires_shared_dir_config():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=sc, conf={SHARED_DIR_CONFIG_KEY: "/shared/"}
    )
    assert get_shared_dir(configured_spark) == "/shared"
