"""Test that the snapshot stream indexes history per stay without sorting. All data is synthetic."""

from __future__ import annotations

import pytest

from tests.comparing import assert_rows
from tests.faults import plans_of_writes
from tests.odd_tables import write_table
from tests.rows import at, entry, patient, reading
from wardflow.streaming import snapshots

# Stays that reappear after discharge, whose latest rows have tied or null timestamps.
DISCHARGED_READINGS = [
    reading("A", 1, hr=None, chosen=True, discharged=True),
    reading("A", 1, rr=None, discharged=True),
    reading("B", None, chosen=True, discharged=True),
    reading("B", 1, hr=70.0, rr=30.0, discharged=True),
    reading("B", 1, hr=90.0, rr=10.0, discharged=True),
]
FIRST_RUN = [reading("A", 2000, chosen=True), reading("B", 2000)]
SECOND_RUN = [
    reading("A", 1, chosen=True),
    reading("B", 1, hr=70.0, rr=10.0),
    reading("B", 1, hr=90.0, rr=30.0),
]


@pytest.fixture
def streamed(spark, tmp_path):
    """Return a job runner over two snapshots that asserts the stay index uses hash aggregation."""
    snapshot_rows = [patient(stay, run_id=1, vitals=[entry(2000)]) for stay in "AB"]
    snapshot_rows += [patient("A", run_id=2, vitals=[entry(1), entry(1, hr=None)])]
    snapshot_rows += [
        patient("B", run_id=2, vitals=[entry(1, 70.0, 10.0), entry(1, 90.0, 30.0)])
    ]
    runs = [
        {"run_id": run_id, "run_at": at(2000 + run_id), "finished": True}
        for run_id in (1, 2)
    ]
    write_table(tmp_path, "vitals_history", DISCHARGED_READINGS)
    write_table(tmp_path, "patient_snapshots", snapshot_rows)
    write_table(tmp_path, "snapshot_runs", runs)

    def run_job(job, *args):
        with plans_of_writes() as plans:
            result = job(spark, str(tmp_path), *args)
        (index_plan,) = (
            plan for path, plan in plans.items() if path.endswith("/stay_index")
        )
        assert "HashAggregate" in index_plan and "SortAggregate" not in index_plan
        return result

    return run_job


def test_returning_stays_inherit_flag_from_latest_discharged_row(streamed):
    assert_rows(
        streamed(snapshots.live_vitals_stream),
        [*DISCHARGED_READINGS, *FIRST_RUN, *SECOND_RUN],
    )


def test_history_as_of_excludes_later_runs(streamed):
    assert_rows(
        streamed(snapshots.stream_history_as_of, at(2001)),
        [*DISCHARGED_READINGS, *FIRST_RUN],
    )


def test_run_log_counts_rows_added_by_returning_stays(streamed):
    assert_rows(
        streamed(snapshots.stream_run_log),
        [(1, at(2001), "applied", 2, 2, 2, 7), (2, at(2002), "applied", 2, 4, 3, 10)],
    )
