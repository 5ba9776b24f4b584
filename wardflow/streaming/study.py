"""Study pipeline on the streamed history: recurring snapshots, enrolment and manual flag edits."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.audit import record_audit_trail
from wardflow.jobs.edits import ENROLMENT, FLAG_IMPORT, log_edit
from wardflow.operators.cohorts import get_enrolled_stays
from wardflow.schemas import CSV_FILE_SCHEMA, HISTORY_SCHEMA, PATIENT_SCHEMA
from wardflow.session import work_folder
from wardflow.sources.csv_files import parse_flag_edits
from wardflow.sources.history_store import HistoryStore
from wardflow.sources.readers import read_cohort, ensure_min_parallelism
from wardflow.sources.stored import StoredTable
from wardflow.streaming.snapshots import SnapshotFeed, merge_snapshots


def stream_audit_trail(
    spark: SparkSession,
    data_dir: str,
    enrol_at: datetime = datetime(2024, 3, 31, 1, tzinfo=UTC),
    import_at: datetime = datetime(2024, 3, 31, 9, tzinfo=UTC),
) -> DataFrame:
    """Apply the runs, an enrolment and a flag import in time order and return the audit trail.

    The trail shows a study monitor when and how each stay entered or left the experiment, and how
    many of its later readings only inherited the flag.
    """
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients_df = spark.read.schema(PATIENT_SCHEMA).parquet(
        f"{data_dir}/patients.parquet"
    )
    cohort_df = read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    files_df = spark.read.schema(CSV_FILE_SCHEMA).parquet(
        f"{data_dir}/history_files.parquet"
    )
    snapshots_path = f"{data_dir}/patient_snapshots.parquet"
    runs_path = f"{data_dir}/snapshot_runs.parquet"

    work_dir = work_folder(spark, "study")
    store = HistoryStore(spark, f"{work_dir}/history", initial=history_df)
    run_log, audit_trail = (
        StoredTable(spark, f"{work_dir}/{name}") for name in ("run_log", "audit_trail")
    )
    log_edit(store, ENROLMENT, get_enrolled_stays(patients_df, cohort_df), enrol_at)
    log_edit(
        store,
        FLAG_IMPORT,
        parse_flag_edits(ensure_min_parallelism(files_df)),
        import_at,
    )
    merge_snapshots(
        SnapshotFeed(spark, snapshots_path, runs_path, f"{work_dir}/landing"),
        store,
        run_log,
    )
    record_audit_trail(store, audit_trail)
    return audit_trail.read()
