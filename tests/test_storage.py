"""Tests for partitioned tables, record logs and the shared workspace, including retried and interrupted writes."""

import threading
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendmart.operators.changes import diff_tables
from lendmart.operators.reshape import create_literal_df
from lendmart.parallel import run_concurrently
from lendmart.sources import batches, partitioned
from lendmart.sources.batches import RecordLog
from lendmart.sources.files import TempFolder
from lendmart.sources.partitioned import PartitionedTable, Partitioning
from lendmart.sources.tables import write_table
from lendmart.sources.workspace import Scratch, materialize, get_shared_folder
from tests.comparison import assert_same_rows
from tests.faults import (
    SimulatedCrash,
    inject_crash,
    list_data_files,
    simulate_data_file_loss,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))
EXISTING_ROWS = [
    ("a", JANUARY, 5),
    ("a", FEBRUARY, 5),
    ("b", FEBRUARY, 5),
    (None, None, 5),
]
INCOMING_ROWS = [
    ("a", FEBRUARY, 6),
    ("a", FEBRUARY, 6),
    ("b", FEBRUARY, 4),
    (None, None, 7),
    ("c", MARCH, 1),
]
MERGED_ROWS = [
    ("a", JANUARY, 5),
    ("a", FEBRUARY, 6),
    ("b", FEBRUARY, 5),
    (None, None, 7),
    ("c", MARCH, 1),
]


@pytest.fixture
def rows(spark):
    return lambda values: create_literal_df(
        spark, values, "id string, day date, version int"
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path), ["id", "day"], Partitioning.by_month("month", "day")
    )
    partitioned_table.load(rows(EXISTING_ROWS))
    return partitioned_table


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, rows, tmp_path
):
    files_before = list_data_files(tmp_path)
    for batch in (INCOMING_ROWS, INCOMING_ROWS, []):
        table.upsert(rows(batch), ["version"])
        assert_same_rows(spark.read.parquet(table.path).drop("month"), MERGED_ROWS)
    assert {file.parent.name for file in files_before & list_data_files(tmp_path)} == {
        "month=2024-01-01"
    }


def test_upsert_preserves_files_unless_updating_rows_and_clears_staging(
    spark, table, rows, tmp_path
):
    files_before = list_data_files(tmp_path)
    table.upsert(rows([("a", JANUARY, 4), ("c", FEBRUARY, 1)]), ["version"])
    assert files_before < list_data_files(tmp_path)
    table.upsert(rows(INCOMING_ROWS), ["version"])
    assert spark.read.parquet(f"{tmp_path}/_staging/rows").isEmpty()
    assert_same_rows(table.read(), [*MERGED_ROWS, ("c", FEBRUARY, 1)])


def test_compaction_merges_appended_files(table, rows, tmp_path):
    table.append(rows([("c", JANUARY, 1)]))
    table.compact(["2024-01-01"])
    assert len(list_data_files(tmp_path / "month=2024-01-01")) == 1
    assert_same_rows(table.read(), [*EXISTING_ROWS, ("c", JANUARY, 1)])


def test_upsert_rejects_bucket_count_mismatch(table, rows):
    replace(table, partitioning=Partitioning.by_hash("bucket", "id", 4)).load(
        rows(EXISTING_ROWS)
    )
    with pytest.raises(ValueError, match="partitioned by"):
        replace(table, partitioning=Partitioning.by_hash("bucket", "id", 8)).upsert(
            rows(INCOMING_ROWS), ["version"]
        )


def test_write_table_detects_non_table_file_among_many_part_files(rows, tmp_path):
    for name in ("notes.txt", *(f"part-{i}.parquet" for i in range(200))):
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(rows(EXISTING_ROWS), str(tmp_path))


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        table_path = Path(scratch.store(spark.range(3)).path)
        assert table_path.exists()
    assert not table_path.parent.exists()


def test_upsert_crash_before_publish_leaves_table_unchanged(table, rows):
    with inject_crash(partitioned, "write_marker"):
        table.upsert(rows(INCOMING_ROWS), ["version"])
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_upsert_crash_during_publish_recovers_on_next_read(table, rows, tmp_path):
    with inject_crash(PartitionedTable, "replace_partitions"):
        table.upsert(rows(INCOMING_ROWS), ["version"])
    simulate_data_file_loss(tmp_path / "month=2024-02-01")
    assert_same_rows(table.read(), MERGED_ROWS)


def test_upsert_rejects_schema_change(table, rows):
    with pytest.raises(ValueError, match="columns"):
        table.upsert(
            rows(INCOMING_ROWS).selectExpr("id", "day", "double(version) AS version"),
            ["version"],
        )


@pytest.mark.parametrize(
    "wanted",
    [MERGED_ROWS, EXISTING_ROWS[2:3], []],
    ids=["updates", "deletions", "no rows left"],
)
def test_applying_diff_produces_target_rows(table, rows, wanted):
    table.apply_changes(materialize(diff_tables(table.read(), rows(wanted), table.key)))
    assert_same_rows(table.read(), wanted)


def test_write_table_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    rows, configure, tmp_path
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_table(rows(EXISTING_ROWS), str(tmp_path), ["day"])
    assert_same_rows(
        write_table(rows(INCOMING_ROWS), str(tmp_path), ["day"]).read(), INCOMING_ROWS
    )


@pytest.mark.parametrize("mistyped", ["", "reports", "reports/notes.txt"])
def test_write_table_does_not_overwrite_non_table_path(rows, tmp_path, mistyped):
    notes_path = tmp_path / "reports/notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError, match="no part of a table"):
        write_table(rows(EXISTING_ROWS), str(tmp_path / mistyped))
    assert notes_path.read_text() == "keep me"


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_record_log_deduplicates_replayed_batches_and_compacts_files(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    log = RecordLog(
        str(tmp_path),
        lambda df: df.groupBy("day").agg(F.sum("n").alias("n")),
        partition_by,
    )
    batch_df = create_literal_df(spark, [(JANUARY, 1), (JANUARY, 9)], "day date, n int")
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 5, 5, 6):
        log_state = log.add(batch_df, batch_id)
        assert_same_rows(log_state.current(), [(JANUARY, 10 * (batch_id + 1))])
    assert sum(row.n for row in log_state.earlier().collect()) == 60
    assert len(list_data_files(tmp_path)) == 5


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no configuration set.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TempFolder(spark, str(tmp_path))
    assert Path(tmp_path).exists()


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    failed = threading.Event()
    finished = threading.Event()

    def fail():
        failed.set()
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(
            spark,
            fail,
            lambda: failed.wait(10) and spark.range(1).count() and finished.set(),
        )
    assert finished.is_set()
