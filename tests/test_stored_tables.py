from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fundkeel.sources import files
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.stored import StoredTable


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), ["id"])


@pytest.fixture
def rows(spark):
    return lambda **notes: spark.createDataFrame(
        list(notes.items()), "id STRING, note INT"
    ).coalesce(1)


def read_table_contents(table: StoredTable) -> list[tuple]:
    """Reopen the table using only its path and key, and return its sorted rows."""
    return sorted(StoredTable(table.spark, table.path, table.key).read().collect())


def test_table_does_not_exist_before_first_write(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert StoredTable(spark, table.path, schema="id INT").read().collect() == []


def test_failed_write_preserves_existing_data_and_can_be_retried(table, rows):
    table.replace(rows(a=1))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            rows(b=2).union(rows(c=3).selectExpr("id", "int(raise_error('stopped'))"))
        )
    assert read_table_contents(table) == [("a", 1)]
    table.replace(rows(b=2))
    assert read_table_contents(table) == [("b", 2)]


def test_files_without_success_marker_are_ignored(table, rows):
    table.replace(rows(a=1))
    no_marker_writer = rows(b=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/00000002-append-second")
    assert read_table_contents(table) == [("a", 1)]
    table.append(rows(b=3), "second")
    assert read_table_contents(table) == [("a", 1), ("b", 3)]


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    snapshot_df = table.replace(rows(a=1))
    table.replace(snapshot_df.selectExpr("id", "note + 1 AS note"))
    assert snapshot_df.collect() == [("a", 1)]
    assert read_table_contents(table) == [("a", 2)]
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "00000001-full"
    ]


def test_empty_partitioned_table_is_readable(table, rows):
    table.replace(rows(a=1).filter("note > 1"), ["note"])
    assert read_table_contents(table) == []


def test_append_is_idempotent_per_load_name(table, rows):
    table.append(rows(a=1), "first")
    assert table.append(rows(a=9), "first").collect() == [("a", 1)]
    assert read_table_contents(table) == [("a", 1)]
    with pytest.raises(ValueError, match="letters, digits"):
        table.append(rows(b=1), "../elsewhere")


def test_load_history_is_excluded_from_retention_cleanup_by_default(table, rows):
    table.append(rows(a=1), "first")
    table.compact()
    assert table.obsolete_folders() == []
    assert len(table.obsolete_folders(forget_loads=True)) == 1


def test_load_history_is_preserved_by_compact_and_reset_by_replace(table, rows):
    table.append(rows(a=1), "first")
    table.compact()
    table.append(rows(a=1), "first")
    assert read_table_contents(table) == [("a", 1)]
    table.replace(rows(b=2))
    table.append(rows(a=3), "first")
    assert read_table_contents(table) == [("a", 3), ("b", 2)]


def test_only_missing_keys_are_inserted(table, rows):
    table.insert_missing(rows(b=1, d=1))
    assert sorted(table.insert_missing(rows(a=2, b=2, c=2)).collect()) == [
        ("a", 2),
        ("c", 2),
    ]
    assert table.insert_missing(rows()).collect() == []
    assert read_table_contents(table) == [("a", 2), ("b", 1), ("c", 2), ("d", 1)]


@pytest.fixture
def bucketed(spark, tmp_path, rows):
    table = BucketedTable(
        spark, str(tmp_path / "bucketed"), ["id"], "id STRING, note INT"
    )
    table.replace(rows(**dict.fromkeys("abcdefghijklmnop", 0)))
    return table


def test_update_rewrites_one_bucket_and_is_idempotent(bucketed, rows):
    initial_folders = set(bucketed.folders())
    for _ in range(2):
        bucketed.update(
            rows(c=0), lambda df: df.selectExpr("id", "note + 1 AS note"), "raise"
        )
    assert dict(bucketed.read().collect()) == dict.fromkeys("abcdefghijklmnop", 0) | {
        "c": 1
    }
    assert (
        len(initial_folders) > 4 and len(initial_folders - set(bucketed.folders())) == 1
    )
    assert bucketed.obsolete_folders() == list(
        initial_folders - set(bucketed.folders())
    )
    assert (
        bucketed.read(rows(c=0)).collect() == [("c", 1)]
        and len(bucketed.read(rows(c=0)).inputFiles()) == 1
    )


def test_buckets_can_be_reopened_and_emptied_with_different_shuffle_partitions(
    spark, bucketed
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    reopened = BucketedTable(session, bucketed.path, ["id"], bucketed.schema)
    reopened.update(reopened.read(), lambda df: df.filter("id = 'k'"))
    assert bucketed.read().collect() == [("k", 0)]


def test_update_without_commit_marker_is_ignored(bucketed, rows, monkeypatch):
    original_make_folder = files.make_folder

    def fail_on_commit_marker(spark, folder: str) -> None:
        if "-update-" in folder:
            raise InterruptedError("stopped for the test")
        original_make_folder(spark, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "make_folder", fail_on_commit_marker)
        bucketed.update(
            bucketed.read(), lambda df: df.selectExpr("id", "9 AS note"), "lost"
        )
    bucketed.update(rows(a=1), lambda _: rows(a=1))
    assert bucketed.read().filter("note > 0").collect() == [("a", 1)]
    bucketed.replace(rows(z=5))
    assert bucketed.read().collect() == [("z", 5)]


def test_spooled_data_is_written_to_shared_folder_and_cleaned_up(spark, rows):
    with files.spooled(rows(a=1)) as spooled_df:
        (path,) = spooled_df.inputFiles()
        assert files.get_shared_folder(spark).split(":")[-1] in path
    assert not files.exists(spark, path)


def test_cluster_session_does_not_fall_back_to_local_scratch_folder():
    # Stub a cluster session with no shared folder configured.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.new_scratch_folder(cluster_session, "anything")
