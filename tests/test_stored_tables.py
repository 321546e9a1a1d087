"""Test that stored tables never lose or duplicate rows when a write is interrupted."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dealsieve.session import create_local_dataframe
from dealsieve.sources import storage
from dealsieve.sources.stored import KeyedTable

SCHEMA = "id bigint, shelf string, version int"
ROWS = [(1, "a", 1), (2, "a", 1), (3, "b", 5), (4, None, 1)]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture(params=[True, False], ids=["partitioned", "flat"])
def table(request, spark, tmp_path):
    partition_col = col("shelf").alias("part") if request.param else None
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"], partition_col)


def stored(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_append_inserts_only_new_keys(spark, table, monkeypatch, broadcast_keys):
    monkeypatch.setattr("dealsieve.sources.stored.MAX_BROADCAST_KEYS", broadcast_keys)
    assert stored(table) == []
    for batch in (ROWS[:2], [], [(1, "b", 9), *ROWS[2:]], ROWS):
        table.append_new(create_local_dataframe(spark, batch, SCHEMA))
    assert stored(table) == ROWS


def test_append_does_not_publish_uncommitted_files_from_failed_job(
    spark, table, tmp_path
):
    # Simulate the output of a completed task whose job never committed.
    failed_job_table = KeyedTable(
        spark, str(tmp_path / "dead"), SCHEMA, ["id"], *table._partition
    )
    failed_job_table.append_new(create_local_dataframe(spark, ROWS, SCHEMA))
    shutil.copytree(
        failed_job_table.path,
        Path(table.path, "_temporary", "0", "task_202501010000_0001_m_000000"),
    )

    table.append_new(create_local_dataframe(spark, ROWS, SCHEMA))
    assert stored(table) == ROWS


def test_upsert_inserts_updates_and_keeps_newer_rows(spark, table):
    table.upsert(create_local_dataframe(spark, ROWS, SCHEMA))
    table.upsert(create_local_dataframe(spark, [], SCHEMA))
    table.upsert(
        create_local_dataframe(spark, [(2, "a", 2), (3, "b", 4), (5, None, 1)], SCHEMA),
        newest_by=["version"],
    )
    assert stored(table) == [
        (1, "a", 1),
        (2, "a", 2),
        (3, "b", 5),
        (4, None, 1),
        (5, None, 1),
    ]


def test_upsert_skips_unaffected_partitions_and_cleans_up_staging(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["id"], col("shelf").alias("part")
    )
    table.upsert(create_local_dataframe(spark, ROWS, SCHEMA))
    files_before = set(Path(table.path, "part=b").iterdir())
    table.upsert(create_local_dataframe(spark, [(1, "a", 2)], SCHEMA))
    assert set(Path(table.path, "part=b").iterdir()) == files_before
    assert not list(tmp_path.glob("table.staging/*/"))


def test_next_run_recovers_from_partial_overwrite(spark, table, monkeypatch):
    table.upsert(create_local_dataframe(spark, ROWS, SCHEMA))
    original_publish = KeyedTable._publish

    def publish_one_row_then_fail(self, df):
        original_publish(self, df.filter("id = 1"))
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(KeyedTable, "_publish", publish_one_row_then_fail)
        table.upsert(create_local_dataframe(spark, [(1, "a", 2), (3, "b", 6)], SCHEMA))

    assert spark.read.parquet(table.path).filter("id = 2").isEmpty()
    assert stored(table) == [(1, "a", 2), (2, "a", 1), (3, "b", 6), (4, None, 1)]


def test_write_text_overwrites_entire_file(spark, tmp_path):
    file_path = (tmp_path / "new folder" / "note.txt").as_posix()
    for text in ("a long first version", "é"):
        storage.write_text(spark, f"file:{file_path}", text)
    assert storage.read_text(spark, file_path) == "é"
    assert [path.name for path in (tmp_path / "new folder").glob("[!.]*")] == [
        "note.txt"
    ]
