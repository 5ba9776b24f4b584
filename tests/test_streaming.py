"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import plain, tables
from tests.comparing import assert_matches_sql, assert_rows, table_rows
from tests.faults import crashing, count_scanned_rows
from tests.odd_tables import write_table
from tests.rows import at, entry, make_df, patient
from wardflow import HistoryStore, StoredTable
from wardflow.jobs.exports import rejected_table
from wardflow.jobs.vitals import refresh_history
from wardflow.schemas import SNAPSHOT_RUN_SCHEMA
from wardflow.session import materialize
from wardflow.streaming import current, snapshots
from wardflow.streaming import streams_sql as sql
from wardflow.streaming.batches import KeyedTable, stream_table
from wardflow.streaming.snapshots import SnapshotFeed, live_vitals_stream


def run_in_micro_batches(
    spark, odd_dir, folder, table_name, start_stream, crash_at
) -> str:
    """Stream shuffled rows as four micro-batches, compacting each, with a restart and a crash."""
    rows = table_rows(odd_dir, table_name)
    random.Random(3).shuffle(rows)

    def run_stream():
        source_df = stream_table(
            spark, str(folder / "in"), tables.SCHEMAS[table_name], files_per_batch=1
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(current, "KeyedTable", partial(KeyedTable, max_batches=1))
            start_stream(source_df, str(folder / "out")).awaitTermination()

    write_table(folder / "in", table_name, rows[0::4], "first")
    run_stream()
    for file_index in (1, 2, 3):
        write_table(
            folder / "in", table_name, rows[file_index::4], f"piece {file_index}"
        )
    with crashing(crash_at, after=True):
        run_stream()
    run_stream()
    assert len(StoredTable(spark, str(folder / "out")).folders) == 1
    return str(folder / "out")


@pytest.mark.parametrize(
    "keep, table, statement",
    [
        (
            current.keep_latest_vitals,
            current.latest_vitals_table,
            sql.STREAM_LATEST_VITALS,
        ),
        (
            current.keep_unit_windows,
            current.unit_windows_table,
            sql.STREAM_UNIT_WINDOWS,
        ),
    ],
    ids=["latest vitals", "unit windows"],
)
def test_reading_streams_resume(spark, odd_dir, tmp_path, keep, table, statement):
    location = run_in_micro_batches(
        spark, odd_dir, tmp_path, "vitals_history", keep, crash_at=1
    )
    assert_matches_sql(table(spark, location).read(), statement, odd_dir)
    assert not (tmp_path / "out/_checkpoint/state").exists()


@pytest.mark.parametrize(
    "keep, expected",
    [
        (current.keep_current_flags, plain.stream_feature_upsert),
        (current.keep_flag_periods, plain.stream_flag_versions),
    ],
)
def test_export_streams_resume(spark, odd_dir, tmp_path, keep, expected):
    location = run_in_micro_batches(
        spark, odd_dir, tmp_path, "patient_export", keep, crash_at=2
    )
    assert_rows(current.get_flags_table(spark, location).read(), expected(odd_dir))
    assert_rows(
        rejected_table(spark, location).read(), plain.rejected_documents(odd_dir)
    )


@pytest.mark.parametrize(
    "early", [{1, 5, 2, 9}, {5, 4, 8}], ids=["in order", "out of order"]
)
def test_snapshot_jobs_apply_only_complete_runs_and_resume(
    spark, odd_dir, tmp_path, early
):
    rows = table_rows(odd_dir, "patient_snapshots")
    runs = table_rows(odd_dir, "snapshot_runs")
    feed = SnapshotFeed(
        spark, f"{tmp_path}/rows", f"{tmp_path}/runs", f"{tmp_path}/landing", 1
    )

    def get_table(name):
        return StoredTable(spark, f"{tmp_path}/{name}")

    def run_snapshot_jobs():
        store = HistoryStore(
            spark, f"{tmp_path}/history", initial=tables.history(spark, odd_dir)
        )
        snapshots.merge_snapshots(feed, store, get_table("log"))
        snapshots.record_stay_events(feed, get_table("events"))
        snapshots.record_first_seen_readings(feed, get_table("sightings"))

    write_table(tmp_path / "rows", "patient_snapshots", rows[::2], "half of every run")
    early_rows = [row for row in rows[1::2] if row["run_id"] in early]
    write_table(tmp_path / "rows", "patient_snapshots", early_rows)
    write_table(
        tmp_path / "runs",
        "snapshot_runs",
        [run for run in runs if run["run_id"] in early],
    )
    run_snapshot_jobs()
    late_rows = [row for row in rows[1::2] if row["run_id"] not in early]
    write_table(tmp_path / "rows", "patient_snapshots", late_rows, "rest")
    write_table(tmp_path / "runs", "snapshot_runs", runs)
    for crash_after in (False, True):
        with crashing(2, crash_after):
            run_snapshot_jobs()
    run_snapshot_jobs()
    run_snapshot_jobs()

    late_readings_df = snapshots.filter_late_readings(get_table("sightings").read())
    assert_matches_sql(get_table("history").read(), sql.LIVE_VITALS_STREAM, odd_dir)
    assert_matches_sql(get_table("log").read(), sql.STREAM_RUN_LOG, odd_dir)
    assert_matches_sql(get_table("events").read(), sql.STREAM_STAY_EVENTS, odd_dir)
    assert_matches_sql(late_readings_df, sql.STREAM_LATE_READINGS, odd_dir)


def test_stream_matches_one_batch_run_per_snapshot(spark, odd_dir):
    store = tables.create_history_store(spark, odd_dir)
    snapshots_df = tables.read(spark, odd_dir, "patient_snapshots")
    finished_runs_df = tables.read(spark, odd_dir, "snapshot_runs").filter("finished")
    for run in finished_runs_df.sort("run_at", "run_id").collect():
        refresh_history(snapshots_df.filter(f"run_id = {run.run_id}"), store)
    assert_rows(live_vitals_stream(spark, odd_dir), store.read())


def test_out_of_order_run_is_replayed_chronologically(spark, tmp_path):
    rows = [
        patient(f"stay {run_id}", run_id=run_id, vitals=[entry(0)]) for run_id in (1, 2)
    ]
    write_table(tmp_path / "rows", "patient_snapshots", rows)
    feed = SnapshotFeed(
        spark, f"{tmp_path}/rows", f"{tmp_path}/runs", f"{tmp_path}/landing"
    )
    store = HistoryStore(spark, f"{tmp_path}/history")
    log = StoredTable(spark, f"{tmp_path}/log")
    (tmp_path / "runs").mkdir()
    query = feed.follow(lambda: snapshots.merge_snapshots(feed, store, log), "1 second")
    try:
        for run_id in (2, 1):
            runs = [{"run_id": run_id, "run_at": at(run_id), "finished": True}]
            make_df(spark, SNAPSHOT_RUN_SCHEMA, runs).write.parquet(
                feed.runs_location, mode="append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        store.read().select("cpmrn", "isDischarged"),
        [("stay 1", True), ("stay 2", False)],
    )
    log_df = log.read().select("run_id", "status", "total_rows")
    assert_rows(log_df, [(1, "applied", 1), (2, "applied", 2)])


def test_late_run_preserves_updates_from_other_jobs(spark, tmp_path, monkeypatch):
    rows = [
        patient(f"stay {run_id}", run_id=run_id, vitals=[entry(0)]) for run_id in (1, 2)
    ]
    runs = [
        {"run_id": run_id, "run_at": at(run_id), "finished": True} for run_id in (1, 2)
    ]
    write_table(tmp_path / "rows", "patient_snapshots", rows)
    write_table(tmp_path / "runs", "snapshot_runs", runs[1:])
    feed = SnapshotFeed(
        spark, f"{tmp_path}/rows", f"{tmp_path}/runs", f"{tmp_path}/landing"
    )
    store = HistoryStore(spark, f"{tmp_path}/history")
    log = StoredTable(spark, f"{tmp_path}/log")
    snapshots.merge_snapshots(feed, store, log)
    store.replace(store.read().replace(False, True, "isChosenForExperiment"))
    write_table(tmp_path / "runs", "snapshot_runs", runs)
    assert list(snapshots.merge_snapshots(feed, store, log)) == [1]
    stay_flags_df = store.read().select(
        "cpmrn", "isChosenForExperiment", "isDischarged"
    )
    assert_rows(stay_flags_df, [("stay 1", False, True), ("stay 2", True, False)])
    assert_rows(log.read().select("run_id", "total_rows"), [(1, 1), (2, 2)])

    monkeypatch.setattr(
        SnapshotFeed, "applicable", lambda _, unapplied_df: unapplied_df.collect()
    )
    assert snapshots.merge_snapshots(feed, store, log) == {}


def test_keyed_table_compacts_upserted_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_batches=2)
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "nullif(id, 1) AS key", f"{batch_id} AS value"
        )
        table.upsert(batch_df, batch_id)
    assert_rows(table.read(), [(0, 0), (None, 1), (2, 2), (3, 3), (4, 3)])
    assert len(table.table.paths()) == 2


def test_small_batches_avoid_rewrite_and_full_scan_of_large_keyed_table(
    spark, tmp_path
):
    def make_batch(ids_df, value):
        key = F.timestamp_seconds(F.nullif("id", F.lit(7))).alias("key")
        return ids_df.select(key, F.lit(value).alias("state_value"))

    table = KeyedTable(spark, str(tmp_path), ["key"], max_batches=2)
    table.upsert(make_batch(spark.range(500_000).repartition(2), 0), 0)
    (large_folder,) = table.table.folders
    for batch_id in range(1, 5):
        table.upsert(make_batch(spark.range(batch_id, 6), batch_id), batch_id)
    assert len(table.table.folders) == 2 and large_folder in table.table.folders

    lookup_df = make_batch(
        spark.range(500_000).filter("id IN (0, 2, 5, 7, 400000)"), None
    )
    state_df = table.state_of(materialize(lookup_df)).select(
        F.unix_seconds("key"), "state_value"
    )
    assert count_scanned_rows(state_df) < 200_000
    assert_rows(state_df, [(0, 0), (2, 2), (5, 4), (None, 0), (400_000, 0)])
