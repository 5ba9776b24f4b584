"""Tests for merging snapshots into the vitals history, in memory and in storage."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import assert_rows
from tests.odd_tables import write_table
from tests.rows import (
    entry,
    make_df,
    make_history_df,
    patient,
    make_patients_df,
    reading,
)
from wardflow import (
    HistoryStore,
    merge_vitals,
    read_history,
    refresh_vitals,
    update_history,
)
from wardflow.jobs import vitals as jobs
from wardflow.jobs.vitals import refresh_run_counts
from wardflow.operators.history import merge_patient_snapshot
from wardflow.schemas import CSV_FILE_SCHEMA, HISTORY_SCHEMA
from wardflow.session import get_shared_folder
from wardflow.sources.history_store import HistoryChange

FORMATS = pytest.mark.parametrize("file_format", ["parquet", "csv"])

STORED_ROWS = [
    reading("A", 10),
    reading("A", 11, 82.0, None, chosen=True),
    reading("B", 10),
    reading("C", 9, chosen=True, discharged=True),
    reading(None, 9),
]
SNAPSHOT_ROWS = [
    reading("A", 11, 82.0, None),
    reading("A", 11, 84.0, None),
    reading("A", 8),
    reading("C", 12),
    reading("007", 12, chosen=True, discharged=True),
    reading("007", 12),
    reading(None, 12),
]
MERGED_ROWS = [
    *STORED_ROWS[:2],
    reading("B", 10, discharged=True),
    STORED_ROWS[3],
    reading("A", 11, 84.0, None, chosen=True),
    reading("A", 8, chosen=True),
    reading("C", 12, chosen=True),
    reading("007", 12),
    reading("007", 12),
]


def test_merge_vitals_returns_expected_rows(spark):
    assert_rows(
        merge_vitals(
            make_history_df(spark, *STORED_ROWS), make_history_df(spark, *SNAPSHOT_ROWS)
        ),
        MERGED_ROWS,
    )


@pytest.mark.parametrize(
    "stored, admitted, vitals, expected",
    [
        (STORED_ROWS[:3], False, [entry(1)], STORED_ROWS[:3]),
        ([], True, [], []),
        ([], True, [entry(1)], [reading("A", 1)]),
        (
            STORED_ROWS[:3],
            True,
            [],
            [row | {"isDischarged": True} for row in STORED_ROWS[:3]],
        ),
        (
            STORED_ROWS[:3],
            True,
            [entry(8)],
            [*MERGED_ROWS[:3], reading("A", 8, chosen=True)],
        ),
    ],
    ids=[
        "nobody admitted",
        "both empty",
        "empty history",
        "no readings",
        "both have rows",
    ],
)
def test_merge_patient_snapshot_handles_empty_and_populated_inputs(
    spark, stored, admitted, vitals, expected
):
    patients_df = make_patients_df(
        spark, patient("A", isCurrentlyAdmitted=admitted, vitals=vitals)
    )
    assert_rows(
        merge_patient_snapshot(make_history_df(spark, *stored), patients_df), expected
    )


def test_merge_into_empty_history_preserves_snapshot_flags(spark):
    assert_rows(
        merge_vitals(make_history_df(spark), make_history_df(spark, *SNAPSHOT_ROWS)),
        SNAPSHOT_ROWS[:-1],
    )


def test_merge_adds_missing_columns_and_preserves_extra_columns(spark):
    stored_df = (
        make_history_df(spark, STORED_ROWS[0])
        .drop("RR", "isDischarged")
        .withColumn("note", F.lit("x"))
    )
    merged_df = merge_vitals(stored_df, make_history_df(spark, reading("A", 11)))
    assert merged_df.columns == [*HISTORY_SCHEMA.names, "note"]
    expected = [(None, False, "x"), (18.0, False, None)]
    assert_rows(merged_df.select("RR", "isDischarged", "note"), expected)


READINGS = st.lists(
    st.builds(
        reading,
        st.sampled_from(["A", "B", "C"]),
        st.sampled_from([1, 2, None]),
        hr=st.sampled_from([80.0, None]),
        chosen=st.booleans(),
        discharged=st.booleans(),
    ),
    max_size=8,
)


@given(stored=READINGS, fetched=READINGS)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
def test_merge_preserves_stored_rows_and_is_idempotent(spark, stored, fetched):
    snapshot_df = make_history_df(spark, *fetched)
    merged_rows = (
        merge_vitals(make_history_df(spark, *stored), snapshot_df).toArrow().to_pylist()
    )
    assert all(
        row in merged_rows or row | {"isDischarged": True} in merged_rows
        for row in stored
    )
    assert_rows(
        merge_vitals(make_history_df(spark, *merged_rows), snapshot_df), merged_rows
    )


@FORMATS
def test_update_history_is_idempotent(spark, tmp_path, file_format):
    store = HistoryStore(
        spark, str(tmp_path), file_format, initial=make_history_df(spark, *STORED_ROWS)
    )
    assert update_history(
        make_history_df(spark, *SNAPSHOT_ROWS), store
    ) == HistoryChange(5, 2, 9)
    assert_rows(store.read_quarantine(), [STORED_ROWS[-1], SNAPSHOT_ROWS[-1]])

    reopened_store = HistoryStore(spark, str(tmp_path))
    assert update_history(
        make_history_df(spark, *SNAPSHOT_ROWS), reopened_store
    ) == HistoryChange(0, 0, 9)
    assert_rows(reopened_store.read(), MERGED_ROWS)
    assert_rows(reopened_store.read_quarantine(), [STORED_ROWS[-1], SNAPSHOT_ROWS[-1]])


@FORMATS
def test_failed_write_preserves_existing_history(spark, tmp_path, file_format):
    store = HistoryStore(spark, str(tmp_path), file_format)
    store.replace(make_history_df(spark, *MERGED_ROWS))
    failing_df = store.read().withColumn(
        "HR", F.expr("IF(HR = 84, raise_error('disk full'), HR)")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(failing_df)

    reopened_store = HistoryStore(spark, str(tmp_path))
    assert_rows(reopened_store.read(), MERGED_ROWS)
    assert (
        reopened_store.replace(make_history_df(spark, MERGED_ROWS[0])).total_rows == 1
    )


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = HistoryStore(spark, str(tmp_path))
    second_writer = HistoryStore(spark, str(tmp_path))
    first_writer.replace(make_history_df(spark, *MERGED_ROWS))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_history_df(spark, MERGED_ROWS[0]))


def test_update_does_not_rewrite_discharged_rows(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.replace(make_history_df(spark, *MERGED_ROWS))
    closed_paths = [path for path in store.table.paths() if "=closed" in path]
    update_history(make_history_df(spark, reading("A", 20), reading("B", 10)), store)
    assert closed_paths and set(closed_paths) < set(store.table.paths())
    assert_rows(store.read_open().select("cpmrn").distinct(), [("A",)])
    assert store.read().count() == len(MERGED_ROWS) + 1


def make_store_with_closed_months(spark, location) -> tuple[HistoryStore, list[str]]:
    """Return a store (stay A open, B and C closed) and its closed partition paths in time order."""
    closed_readings = [("B", 1, False), ("B", 2000, True), ("C", 4000, False)]
    rows = [
        reading(cpmrn, hours, chosen=is_chosen, discharged=True)
        for cpmrn, hours, is_chosen in closed_readings
    ]
    store = HistoryStore(spark, str(location))
    store.replace(make_history_df(spark, reading("A", 1), *rows))
    return store, sorted(path for path in store.table.paths() if "=closed" in path)


def corrupt_parquet_files(directories):
    for file in (
        file for directory in directories for file in Path(directory).glob("*.parquet")
    ):
        file.write_text("deliberately corrupt content, made up for the test")


def test_update_without_reopened_stays_skips_closed_partitions(spark, tmp_path):
    store, closed_paths = make_store_with_closed_months(spark, tmp_path)
    corrupt_parquet_files(closed_paths)
    snapshot_df = make_history_df(
        spark, reading("A", 1), reading("A", 2), reading("D", 4000)
    )
    assert update_history(snapshot_df, store) == HistoryChange(2, 0, 6)


def test_update_with_reopened_stay_reads_only_matching_month_partitions(
    spark, tmp_path
):
    store, closed_paths = make_store_with_closed_months(spark, tmp_path)
    corrupt_parquet_files(closed_paths[1:])
    update_history(make_history_df(spark, reading("B", 1), reading("B", 2)), store)
    assert_rows(store.read_open(), [reading("B", 2, chosen=True)])


def test_enrolments_and_flag_edits_rewrite_only_affected_month_partitions(
    spark, tmp_path
):
    store, closed_paths = make_store_with_closed_months(spark, tmp_path)
    beds_df = spark.sql(
        "SELECT 'North' AS hospital_name, 'ICU' AS unit_name, '01' AS bed_no"
    )
    jobs.enrol_listed_beds(make_patients_df(spark, patient("C")), beds_df, store)
    assert set(closed_paths) & set(store.table.paths()) == set(closed_paths[:2])

    header = "isChosenForExperiment,RR,HR,vitalTimestamp,encounter,cpmrn\n"
    edits_df = make_df(
        spark,
        CSV_FILE_SCHEMA,
        [{"csv_text": header + "TRUE,18,80.0,2024-01-01T01:00:00,1,B"}],
    )
    changed_counts = [
        jobs.merge_flag_edits(edits_df, store).filter("changed").count()
        for _ in range(2)
    ]
    assert changed_counts == [1, 0] and set(closed_paths) & set(
        store.table.paths()
    ) == {closed_paths[1]}
    assert store.read().columns == HISTORY_SCHEMA.names
    assert_rows(store.read().filter("NOT isChosenForExperiment"), [reading("A", 1)])


def test_update_cleans_up_temporary_snapshot_files(spark, tmp_path):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = set(shared_dir.rglob("*.parquet"))
    update_history(
        make_history_df(spark, *SNAPSHOT_ROWS), HistoryStore(spark, str(tmp_path))
    )
    assert set(shared_dir.rglob("*.parquet")) == files_before


def test_initial_load_preserves_snapshot_flags(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "new"))
    update_history(make_history_df(spark), store)
    assert not (tmp_path / "new").exists()
    update_history(make_history_df(spark, *SNAPSHOT_ROWS), store)
    assert_rows(store.read(), SNAPSHOT_ROWS[:-1])


def test_update_preserves_manual_edits_to_csv_history(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path), "csv")
    update_history(make_history_df(spark, reading("A", 1)), store)
    edited_csv = (
        ",".join(HISTORY_SCHEMA.names)
        + "\r\nA,1,North,ICU,01,80,18,2024-01-01T02:00:00,,TRUE,False"
    )
    Path(store.table.paths()[0], "edited.csv").write_text(edited_csv)
    snapshot_df = make_history_df(spark, reading("A", 2), reading("A", 3))
    assert update_history(snapshot_df, store).rows_added == 1
    assert store.read().filter("isChosenForExperiment").count() == 2


def test_refresh_skips_write_without_admissions_and_discharges_all_without_readings(
    spark, tmp_path
):
    store = HistoryStore(
        spark, str(tmp_path / "history"), initial=make_history_df(spark, *STORED_ROWS)
    )
    discharged_patient = patient("A", isCurrentlyAdmitted=False, vitals=[entry(1)])
    assert jobs.refresh_history(
        make_patients_df(spark, discharged_patient), store
    ) == jobs.RefreshReport(0, 0, 4, 0)
    assert not (tmp_path / "history").exists()

    jobs.refresh_history(
        make_patients_df(spark, patient("A", vitals=[entry(1, verified=False)])), store
    )
    assert_rows(store.read().select("isDischarged"), [(True,)] * 4)


def test_refresh_treats_missing_history_as_empty(spark, tmp_path):
    vitals = [entry(1, 0.0, None), entry(2, None, None), None]
    write_table(tmp_path, "patients", [patient("A", vitals=vitals)])
    report = refresh_vitals(
        spark, f"{tmp_path}/patients.parquet", f"{tmp_path}/history"
    )
    assert (report.patients_read, report.rows_added, report.total_rows) == (1, 1, 1)


def test_invalid_location_or_corrupt_history_raises(spark, tmp_path):
    write_table(tmp_path / "plain", "vitals_history", STORED_ROWS)
    for location in (
        "",
        None,
        f"{tmp_path}/plain",
        f"{tmp_path}/plain/vitals_history.parquet",
    ):
        with pytest.raises(ValueError):
            HistoryStore(spark, location)
    with pytest.raises(AnalysisException):
        read_history(spark, f"{tmp_path}/absent")

    store = HistoryStore(spark, f"{tmp_path}/damaged")
    store.replace(make_history_df(spark, *STORED_ROWS))
    # Simulate a corrupt Parquet file with synthetic content.
    Path(store.table.paths()[0], "broken.parquet").write_text(
        "not a Parquet file at all"
    )
    with pytest.raises(Exception, match="broken.parquet"):
        update_history(make_history_df(spark, *SNAPSHOT_ROWS), store)
    assert HistoryStore(spark, f"{tmp_path}/damaged").table.version.number == 1


def test_preview_counts_match_refresh_report(spark, odd_dir):
    preview = refresh_run_counts(spark, odd_dir).first()
    store = tables.create_history_store(spark, odd_dir)
    report = jobs.refresh_history(tables.patients(spark, odd_dir), store)
    expected = (
        preview.rows_added,
        preview.keyless_rows,
        preview.total_rows,
        preview.patients_read,
    )
    assert report == jobs.RefreshReport(*expected)


def test_backfill_is_idempotent_and_preserves_existing_rows(spark, odd_dir):
    store = tables.create_history_store(spark, odd_dir)
    patients_df = tables.patients(spark, odd_dir)
    patients_df = patients_df.withColumn("isCurrentlyAdmitted", F.expr("CPMRN < '10'"))
    added_df = jobs.backfill_store(patients_df, store)
    assert not added_df.isEmpty()
    assert jobs.backfill_store(patients_df, store).isEmpty()
    assert_rows(store.read(), tables.history(spark, odd_dir).union(added_df))


def test_enrolment_and_compaction_are_idempotent(spark, odd_dir):
    store = tables.create_history_store(spark, odd_dir)
    patients_df = tables.patients(spark, odd_dir)
    cohort_df = tables.cohort(spark, odd_dir)
    for job in (
        partial(jobs.enrol_listed_beds, patients_df, cohort_df),
        jobs.compact_store,
    ):
        job(store)
        first_run_df = store.read()
        job(store)
        assert_rows(store.read(), first_run_df)
