"""Test that task sizes stay bounded as snapshots and history grow. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_rows, settings
from tests.odd_tables import write_table
from tests.rows import at, entry, make_df, make_history_df, patient, reading
from wardflow import HistoryStore, StoredTable, session
from wardflow.schemas import PATIENT_SNAPSHOT_SCHEMA
from wardflow.streaming import snapshots

STAYS = [f"S{i}" for i in range(200)]


def max_rows_written_per_task(written_df: DataFrame) -> int:
    """Return the maximum rows written by one task, using the task and job IDs in file names."""
    task_id = F.substring_index("_metadata.file_name", ".", 1)
    return max(
        row_count for _, row_count in written_df.groupBy(task_id).count().collect()
    )


def make_snapshot_feed(spark, folder, *run_ids: int) -> snapshots.SnapshotFeed:
    runs = [
        {"run_id": run_id, "run_at": at(10 + run_id), "finished": True}
        for run_id in run_ids
    ]
    write_table(folder, "snapshot_runs", runs)
    names = ("patient_snapshots.parquet", "snapshot_runs.parquet", "landing")
    return snapshots.SnapshotFeed(spark, *(str(folder / name) for name in names))


def test_files_sorted_per_task_are_bounded_regardless_of_files_per_core(
    spark, tmp_path
):
    history_rows = [reading(stay, 1, discharged=True) for stay in STAYS]
    snapshot_rows = [patient(stay, run_id=1, vitals=[entry(2)]) for stay in STAYS]
    tables = {
        "vitals_history": make_history_df(spark, *history_rows),
        "patient_snapshots": make_df(spark, PATIENT_SNAPSHOT_SCHEMA, snapshot_rows),
    }
    for name, df in tables.items():
        df.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(
            f"{tmp_path}/{name}.parquet"
        )
    initial_df = spark.read.parquet(f"{tmp_path}/vitals_history.parquet")
    store = HistoryStore(spark, f"{tmp_path}/history", initial=initial_df)
    feed = make_snapshot_feed(spark, tmp_path, 1)
    # Spark adds a 4 MB open cost per file, so 20 files simulate 80 MB on one core.
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        snapshots.merge_snapshots(feed, store, StoredTable(spark, f"{tmp_path}/log"))
    assert (
        max_rows_written_per_task(
            spark.read.parquet(*store.table.paths()).filter("isDischarged")
        )
        <= 40
    )
    assert (
        max_rows_written_per_task(spark.read.parquet(f"{tmp_path}/landing/rows")) <= 40
    )
    assert_rows(
        store.read_as_of(at(11)), [*history_rows, *(reading(stay, 2) for stay in STAYS)]
    )


@pytest.mark.parametrize(
    "own, within", [("1GB", "16777216"), ("64k", "64k"), ("4096", "4096")]
)
def test_small_tasks_caps_partition_size_and_restores_conf_on_failure(
    spark, own, within
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": own}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError, match="power cut"), session.small_tasks(spark):
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == within
            raise OSError("power cut")
        assert spark.conf.getAll == original_conf


def test_reading_lookup_scales_beyond_session_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    snapshot_rows = [
        patient(
            stay, run_id=run_id, vitals=[entry(hours) for hours in range(run_id + 1)]
        )
        for stay in STAYS
        for run_id in (1, 2)
    ]
    write_table(tmp_path, "patient_snapshots", snapshot_rows)
    initial_df = make_history_df(spark, *(reading(stay, 0) for stay in STAYS))
    store = HistoryStore(spark, f"{tmp_path}/history", initial=initial_df)
    log = StoredTable(spark, f"{tmp_path}/log")
    max_task_sizes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        written_df = session.materialize(df)
        if "HR" in df.columns:
            max_task_sizes.append(max_rows_written_per_task(written_df))
        return written_df

    monkeypatch.setattr(snapshots, "materialize", materialize_spy)
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100, raising=False)
    large_scale_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, large_scale_conf):
        snapshots.merge_snapshots(make_snapshot_feed(spark, tmp_path, 1, 2), store, log)
    assert len(max_task_sizes) == 2 and max(max_task_sizes) <= 100
    assert_rows(
        log.read(),
        [
            (1, at(11), "applied", 200, 400, 200, 400),
            (2, at(12), "applied", 200, 600, 200, 600),
        ],
    )
