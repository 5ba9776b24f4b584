"""Runs and edits are applied in event-time order, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import plain, tables
from tests.comparing import assert_matches_sql, assert_rows, table_rows
from tests.faults import crashing
from tests.odd_tables import START, write_table
from tests.rows import at, entry, make_history_df, patient, make_patients_df, reading
from wardflow import (
    HistoryStore,
    StoredTable,
    enrol_listed_beds,
    import_flags,
    update_history,
)
from wardflow.jobs.audit import record_audit_trail
from wardflow.jobs.edits import EditReport, list_edits, withdraw_edit
from wardflow.jobs.vitals import backfill_store, compact_store, merge_flag_edits
from wardflow.sources.timeline import EditLog
from wardflow.streaming.snapshots import SnapshotFeed, merge_snapshots
from wardflow.streaming.streams_sql import STREAM_RUN_LOG


class StudyHarness:
    """Streaming test harness that reopens the history store at each step to simulate a restart."""

    def __init__(
        self, spark, folder, snapshots: list[dict], runs: list[dict], initial=None
    ):
        write_table(folder / "rows", "patient_snapshots", snapshots)
        self.spark = spark
        self.folder = folder
        self.runs = runs
        self.initial = initial

    @property
    def store(self) -> HistoryStore:
        return HistoryStore(self.spark, f"{self.folder}/history", initial=self.initial)

    @property
    def log(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/log")

    def deliver(self, *run_ids: int) -> list[int]:
        """Add runs to the ledger, merge pending snapshots and return the applied run IDs."""
        if run_ids:
            new_runs = [run for run in self.runs if run["run_id"] in run_ids]
            write_table(
                self.folder / "runs", "snapshot_runs", new_runs, f"from {run_ids[0]}"
            )
        paths = (f"{self.folder}/{name}" for name in ("rows", "runs", "landing"))
        return list(
            merge_snapshots(SnapshotFeed(self.spark, *paths), self.store, self.log)
        )


@pytest.fixture
def study(spark, tmp_path) -> StudyHarness:
    """Synthetic runs at hours 1 to 3. Each adds a reading for patient A; only run 2 includes B."""
    rows = [patient("A", run_id=run, vitals=[entry(run)]) for run in (1, 2, 3)]
    rows += [patient("B", run_id=2, vitals=[entry(2), entry(2)])]
    runs = [{"run_id": run, "run_at": at(run), "finished": True} for run in (1, 2, 3)]
    return StudyHarness(spark, tmp_path, rows, runs)


def enrol(store: HistoryStore, *cpmrns: str, hours: float | None = None) -> None:
    spark = store.table.spark
    beds_df = spark.sql(
        "SELECT 'North' AS hospital_name, 'ICU' AS unit_name, '01' AS bed_no"
    )
    enrol_listed_beds(
        make_patients_df(spark, *map(patient, cpmrns)),
        beds_df,
        store,
        hours and at(hours),
    )


def test_late_run_replay_preserves_edits_across_crashes(spark, odd_dir, tmp_path):
    rows = table_rows(odd_dir, "patient_snapshots")
    runs = table_rows(odd_dir, "snapshot_runs")
    study = StudyHarness(spark, tmp_path, rows, runs, tables.history(spark, odd_dir))
    enrol_at = START + timedelta(hours=36)
    import_at = START + timedelta(hours=50)
    enrol_inputs = tables.patients(spark, odd_dir), tables.cohort(spark, odd_dir)

    assert study.deliver(1, 5) == [5]
    with crashing(1, after=True):
        enrol_listed_beds(*enrol_inputs, study.store, enrol_at)
    enrol_listed_beds(*enrol_inputs, study.store, enrol_at)
    merge_flag_edits(
        tables.read(spark, odd_dir, "history_files"), study.store, import_at
    )
    assert study.deliver(9, 3, 4, 7, 8) == [3, 4, 8]
    with crashing(3, after=False):
        study.deliver(2)
    assert study.deliver() == [3, 4, 8]

    assert len(EditLog(study.store.table).edits()) == 2
    assert_rows(study.store.read(), plain.study_history(odd_dir, enrol_at, import_at))
    assert_matches_sql(study.log.read(), STREAM_RUN_LOG, odd_dir)
    audit_table = StoredTable(spark, f"{tmp_path}/trail")
    record_audit_trail(study.store, audit_table)
    assert_rows(
        audit_table.read(), plain.stream_audit_trail(odd_dir, enrol_at, import_at)
    )


def test_late_edit_is_deferred_to_stream_and_applied_as_of_its_event_time(study):
    study.deliver(1, 2)
    enrol(study.store, "A", "B", hours=1)
    assert study.store.read().filter("isChosenForExperiment").isEmpty()
    assert study.deliver() == [2]
    enrolled_rows = [reading("A", hours, chosen=True) for hours in (1, 2)]
    assert_rows(study.store.read(), [*enrolled_rows, reading("B", 2), reading("B", 2)])


def test_edit_during_interrupted_replay_preserves_all_runs(study):
    study.deliver(1, 3)
    with crashing(1, after=True):
        study.deliver(2)
    enrol(study.store, "B", hours=9)
    assert study.deliver() == [3]
    discharged_row = reading("B", 2, chosen=True, discharged=True)
    assert_rows(
        study.store.read(),
        [*(reading("A", hours) for hours in (1, 2, 3)), discharged_row, discharged_row],
    )


def test_backfill_and_compaction_are_replayed_after_late_run(spark, study):
    study.deliver(1, 3)
    discharged_patient = patient(
        "B", isCurrentlyAdmitted=False, vitals=[entry(2), entry(2.5)]
    )
    assert (
        backfill_store(make_patients_df(spark, discharged_patient), study.store).count()
        == 2
    )
    compact_store(study.store)
    assert study.deliver(2) == [2, 3]
    expected = [("A", at(hours), False, 1) for hours in (1, 2, 3)]
    expected += [("B", at(2), True, 2), ("B", at(2.5), True, 1)]
    columns = ("cpmrn", "vitalTimestamp", "isDischarged", "copies")
    assert_rows(study.store.read().select(*columns), expected)
    assert_rows(
        study.log.read().select("run_id", "total_rows"), [(1, 1), (2, 4), (3, 5)]
    )


def test_batch_refresh_of_streamed_history_is_replayed_after_late_run(spark, study):
    study.deliver(3)
    assert (
        update_history(make_history_df(spark, reading("A", 4)), study.store).rows_added
        == 1
    )
    assert study.deliver(2) == [2, 3]
    discharged_row = reading("B", 2, discharged=True)
    assert_rows(
        study.store.read(),
        [*(reading("A", hours) for hours in (2, 3, 4)), discharged_row, discharged_row],
    )


def test_timestamped_refreshes_are_ordered_idempotent_and_reversible(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    later_df = make_history_df(spark, reading("A", 2)).withColumn(
        "reviewNote", F.lit("seen")
    )
    update_history(later_df, store, at(2))
    earlier_df = make_history_df(spark, reading("A", 1), reading("B", 1))
    changes = [update_history(earlier_df, store, at(1)) for _ in range(2)]
    assert [(change.rows_added, change.total_rows) for change in changes] == [
        (2, 3),
        (0, 3),
    ]
    actual_df = store.read().select("cpmrn", "isDischarged", "reviewNote")
    assert_rows(
        actual_df, [("A", False, None), ("A", False, "seen"), ("B", True, None)]
    )
    withdraw_edit(store, 1)
    assert_rows(store.read(), earlier_df)


def test_edits_are_reordered_immediately_without_stream(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.replace(make_history_df(spark, reading("A", 1), reading("A", 2)))
    import_flags(make_history_df(spark, reading("A", 2, chosen=False)), store, at(6))
    enrol(store, "A", hours=5)
    assert_rows(store.read(), [reading("A", 1, chosen=True), reading("A", 2)])


def test_withdrawing_enrolment_clears_inherited_flags(study):
    study.deliver(1)
    enrol(study.store, "A", hours=1.5)
    study.deliver(3)
    withdraw_edit(study.store, 1)
    assert [edit.status for edit in list_edits(study.store)] == ["applied", "waiting"]
    assert_rows(
        study.store.read(), [reading("A", hours, chosen=True) for hours in (1, 3)]
    )
    with crashing(1, after=True):
        study.deliver()
    assert study.deliver() == [3]
    assert_rows(study.store.read(), [reading("A", 1), reading("A", 3)])
    assert_rows(study.log.read().select("run_id", "total_rows"), [(1, 1), (3, 2)])
    assert list_edits(study.store) == [
        EditReport(1, "enrolment", at(1.5).isoformat(), 1, "withdrawn", None),
        EditReport(2, "withdrawal", at(1.5).isoformat(), 1, "applied", 1),
    ]


def test_withdrawal_without_stream_is_immediate_and_preserves_later_edits(
    spark, tmp_path
):
    store = HistoryStore(spark, str(tmp_path))
    store.replace(make_history_df(spark, reading("A", 1), reading("B", 1)))
    enrol(store, "A", hours=5)
    enrol(store, "B", hours=6)
    for _ in range(2):
        withdraw_edit(store, 1)
    assert_rows(store.read(), [reading("A", 1), reading("B", 1, chosen=True)])

    enrol(store, "A", hours=5)
    assert_rows(store.read(), [reading(cpmrn, 1, chosen=True) for cpmrn in "AB"])
    store.append(make_history_df(spark, reading("C", 1)))
    for edit_number, expected_error in (
        (2, "cannot be undone"),
        (3, "no edit 3"),
        (9, "no edit 9"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            withdraw_edit(store, edit_number)
    assert [edit.status for edit in list_edits(store)] == [
        "withdrawn",
        *["applied"] * 3,
    ]


def test_read_as_of_includes_late_arriving_runs_and_edits(study):
    study.deliver(1, 3)
    enrol(study.store, "B", hours=2)
    study.deliver(2)
    store = study.store
    second_run_rows = [reading("A", 2), *[reading("B", 2, chosen=True)] * 2]
    assert_rows(store.read_as_of(at(0)), [])
    assert_rows(store.read_as_of(at(2) - timedelta(microseconds=1)), [reading("A", 1)])
    assert_rows(
        store.read_as_of(at(2).replace(tzinfo=None)),
        [reading("A", 1), *second_run_rows],
    )
    assert_rows(store.read_as_of(at(9)), store.read())


def test_full_replay_is_skipped_when_initial_table_is_missing(spark, study):
    initial_row = reading("old", 0, discharged=True)
    study.initial = make_history_df(spark, initial_row)
    study.deliver(3)
    assert_rows(study.store.read_as_of(at(0)), [initial_row])
    study.initial = None
    assert study.deliver(1) == [1]
    assert_rows(study.store.read(), [initial_row, reading("A", 1), reading("A", 3)])
    with pytest.raises(ValueError, match="initial table"):
        study.store.read_as_of(at(0))
