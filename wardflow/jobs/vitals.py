"""Jobs that build, merge, repair and validate the vitals history."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.values import hours_between
from wardflow.jobs import edits
from wardflow.jobs.exports import stage_documents
from wardflow.jobs.patients import PLACEHOLDER_CPMRN
from wardflow.jobs.runs import merge_snapshot
from wardflow.operators import history, vitals
from wardflow.operators.cohorts import get_enrolled_stays
from wardflow.operators.distress import FLAG_COLUMNS, with_distress_flags
from wardflow.operators.documents import get_latest_versions, to_typed_patients
from wardflow.operators.history import (
    admitted_stays,
    align_history_columns,
    conform_to_history,
    has_stay_key,
    latest_flag,
    unseen_readings,
    filter_with_stay_key,
)
from wardflow.operators.joins import (
    join_lookup,
    bloom_filter_by_keys,
    semi_join_by_keys,
)
from wardflow.operators.patients import admitted, preferred_document_agg
from wardflow.operators.vitals import stay_key_columns, is_reading, vitals_snapshot
from wardflow.schemas import (
    CSV_FILE_SCHEMA,
    HISTORY_SCHEMA,
    PATIENT_SCHEMA,
    PATIENT_SNAPSHOT_SCHEMA,
    READING_KEY,
    STAY_KEY,
    prune_patient_schema,
)
from wardflow.session import (
    DUPLICATE_KEYS_SETTING,
    materialize,
    scratch_space,
    work_folder,
)
from wardflow.sources.csv_files import parse_flag_edits, parse_history_records
from wardflow.sources.history_store import HistoryChange, HistoryStore
from wardflow.sources.readers import (
    JSON_LINES,
    read_cohort,
    read_export,
    read_patients,
    ensure_min_parallelism,
)
from wardflow.sources.stored import StoredTable
from wardflow.sources.timeline import get_latest_run_position

logger = logging.getLogger(__name__)

_VITALS_FIELDS = prune_patient_schema(*PATIENT_SNAPSHOT_SCHEMA.names, "updatedAt")


@dataclass(frozen=True)
class RefreshReport(HistoryChange):
    patients_read: int


@dataclass(frozen=True)
class LoadReport(RefreshReport):
    documents_read: int
    lines_quarantined: int


def explode_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per charted vitals entry across all patient documents."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return vitals.explode_vitals(patients)


def verified_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verified vitals entries."""
    return vitals.verified(explode_vitals(spark, data_dir))


def measured_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vitals entries that have a heart rate or a respiratory rate."""
    return vitals.filter_measured_vitals(explode_vitals(spark, data_dir))


def extract_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a snapshot of the verified readings for admitted patients."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return vitals.vitals_snapshot(patients)


def vitals_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's vitals entries that reach the history, and exclusions by reason."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return vitals.compute_vitals_funnel(patients)


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the history to its schema, defaulting null flags to false."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return conform_to_history(history_df)


def distinct_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stays in the history."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return history.get_distinct_stays(history_df)


def departed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays that are in the history but missing from the snapshot."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return history.find_departed_stays(history_df, extract_vitals(spark, data_dir))


def mark_discharged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that have a stay key, with departed stays marked as discharged."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    snapshot = extract_vitals(spark, data_dir)
    return history.mark_discharged(filter_with_stay_key(history_df), snapshot)


def carry_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each stay's latest experiment flag from the history to the snapshot."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    snapshot = extract_vitals(spark, data_dir)
    return history.carry_flag(snapshot, history_df)


def new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of readings that the next run would insert."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return history.new_readings(history_df, extract_vitals(spark, data_dir))


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history plus new readings without discharging stays, as for a partial extract."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    snapshot = extract_vitals(spark, data_dir)
    return history_df.unionByName(
        history.new_readings(history_df, snapshot), allowMissingColumns=True
    )


def merge_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history merged with the current snapshot, without writing it."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return history.merge_patient_snapshot(history_df, patients)


def live_vitals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one scheduled refresh and return the stored history."""
    initial = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    location = work_folder(spark, "history")
    refresh_vitals(spark, f"{data_dir}/patients.parquet", location, initial=initial)
    return history.get_valid_readings(
        HistoryStore(spark, location, initial=initial).read()
    )


def refresh_vitals(
    spark: SparkSession,
    patients_location: str,
    history_location: str,
    *,
    patients_format: str = "parquet",
    history_format: str = "parquet",
    initial: DataFrame | None = None,
    at: datetime | None = None,
) -> RefreshReport:
    """Run a scheduled refresh that merges admitted patients' readings into the stored history.

    A missing history is initialized from ``initial`` if given, and otherwise starts empty. See
    :func:`update_history` for ``at``.
    """
    store = HistoryStore(spark, history_location, history_format, initial)
    patients = read_patients(spark, patients_location, patients_format, _VITALS_FIELDS)
    return refresh_history(patients, store, at)


def refresh_history(
    patients: DataFrame, store: HistoryStore, at: datetime | None = None
) -> RefreshReport:
    """Merge the readings of the admitted ``patients`` into the history.

    Skips the write if no patients are admitted, since that most likely indicates a bad extract.
    """
    patients_read = admitted(patients).count()
    if patients_read:
        change = update_history(vitals_snapshot(patients), store, at)
    else:
        logger.warning("nobody is admitted; %s is left as it is", store.table.location)
        change = HistoryChange(0, 0, history.get_valid_readings(store.read()).count())
    logger.info("read %d admitted patients", patients_read)
    return RefreshReport(**asdict(change), patients_read=patients_read)


def update_history(
    snapshot: DataFrame, store: HistoryStore, at: datetime | None = None
) -> HistoryChange:
    """Merge a prepared snapshot into the history. An empty snapshot discharges every stay.

    The snapshot is materialized first so that every step reads the same rows, even from a live
    source. If a snapshot time ``at`` is given or the history is streamed, the snapshot is recorded
    in the edit log. It is then applied in timestamp order, can be retracted, and is replayed when
    an earlier step arrives late or is retracted.
    """
    if at or get_latest_run_position(store.table):
        return edits.log_and_apply_refresh(store, snapshot, at)
    with scratch_space(snapshot.sparkSession):
        return merge_snapshot(store, materialize(conform_to_history(snapshot)))


def live_vitals_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the raw export into a CSV history and read it back."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    location = work_folder(spark, "history")
    export_location = f"{data_dir}/patient_export.parquet"
    load_vitals_from_export(spark, export_location, location, export_format="parquet")
    return HistoryStore(spark, location).read()


def load_vitals_from_export(
    spark: SparkSession,
    export_location: str,
    history_location: str,
    *,
    export_format: str = JSON_LINES,
    history_format: str = "csv",
) -> LoadReport:
    """Refresh the history from raw export lines, using the latest version of each document.

    Malformed lines are quarantined. The load fails if a non-empty export has no parseable lines.
    """
    store = HistoryStore(spark, history_location, history_format)
    lines = read_export(spark, export_location, export_format)

    def get_latest_patients(documents: DataFrame) -> DataFrame:
        typed_patients = to_typed_patients(documents, _VITALS_FIELDS)
        admitted_vitals = F.when(F.col("isCurrentlyAdmitted"), F.col("vitals"))
        return get_latest_versions(typed_patients.withColumn("vitals", admitted_vitals))

    with scratch_space(spark):
        patients, counts = stage_documents(
            lines, get_latest_patients, store.table.location
        )
        counts.require_documents()
        refresh_report = refresh_history(patients, store)
    return LoadReport(
        **asdict(refresh_report),
        documents_read=counts.documents_read,
        lines_quarantined=counts.lines_quarantined,
    )


def read_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ward desks' CSV history files into the history schema, regardless of layout."""
    files = spark.read.schema(CSV_FILE_SCHEMA).parquet(
        f"{data_dir}/history_files.parquet"
    )
    return parse_history_records(ensure_min_parallelism(files))


def history_files_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot into the ward desks' histories, write the result as CSV and read it back.

    Empty strings are returned as null, matching the source files.
    """
    records = materialize(
        read_history_files(spark, data_dir).drop("file_path", "record_no")
    )
    store = HistoryStore(spark, work_folder(spark, "history"), "csv", initial=records)
    update_history(extract_vitals(spark, data_dir), store)
    return store.read().replace("", None)


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as CSV and read it back."""
    store = HistoryStore(spark, work_folder(spark, "history"), "csv")
    store.replace(conform_history(spark, data_dir))
    return store.read()


def enrol_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrol the patients in the cohort's beds, then write and return the updated history."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    cohort = read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    store = HistoryStore(spark, work_folder(spark, "history"), initial=history_df)
    enrol_listed_beds(patients, cohort, store)
    return store.read()


def enrol_listed_beds(
    patients: DataFrame,
    cohort: DataFrame,
    store: HistoryStore,
    at: datetime | None = None,
) -> HistoryChange:
    """Set the experiment flag on the stays of admitted patients in the ``cohort`` beds.

    The enrolment is ordered among the runs by ``at``, or by default after all applied runs.
    """
    edits.log_edit(store, edits.ENROLMENT, get_enrolled_stays(patients, cohort), at)
    return edits.apply_new_edits(store)


def import_flag_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply experiment flags from the ward desks' CSV files, then write and return the history."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    files = spark.read.schema(CSV_FILE_SCHEMA).parquet(
        f"{data_dir}/history_files.parquet"
    )
    store = HistoryStore(spark, work_folder(spark, "history"), initial=history_df)
    return merge_flag_edits(ensure_min_parallelism(files), store)


def merge_flag_edits(
    files: DataFrame, store: HistoryStore, at: datetime | None = None
) -> DataFrame:
    """Parse flag edits from CSV copies of the history and apply them with :func:`import_flags`."""
    return import_flags(parse_flag_edits(files), store, at)


def import_flags(
    flag_edits: DataFrame, store: HistoryStore, at: datetime | None = None
) -> DataFrame:
    """Update the history's experiment flags from the readings in ``flag_edits``.

    The import is ordered among the runs by ``at``, or by default after all applied runs. Returns
    the full current history with the edits applied and ``changed`` set on rows whose flag changed.
    """
    logged_edits = edits.log_edit(store, edits.FLAG_IMPORT, flag_edits, at)
    updated_history = history.apply_flag_edits(
        align_history_columns(store.read()), logged_edits
    )
    edits.apply_new_edits(store)
    return updated_history


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated history."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    store = HistoryStore(spark, work_folder(spark, "history"), initial=history_df)
    compact_store(store)
    return store.read()


def compact_store(store: HistoryStore) -> HistoryChange:
    """Rewrite the history to deduplicate readings and compact its small directories."""
    edits.log_edit(store, edits.COMPACTION, store.read().limit(0))
    return edits.apply_new_edits(store)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the end-of-stay readings that earlier runs missed."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    store = HistoryStore(spark, work_folder(spark, "history"), initial=history_df)
    return backfill_store(patients, store)


def backfill_store(patients: DataFrame, store: HistoryStore) -> DataFrame:
    """Backfill and return the readings charted between a stay's last refresh and its end."""
    missed_readings = history.find_missed_readings(
        conform_to_history(store.read()), patients
    )
    backfilled_readings = edits.log_edit(store, edits.BACKFILL, missed_readings)
    edits.apply_new_edits(store)
    return backfilled_readings


def experiment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the experiment readings with each patient's distress flags."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return write_experiment_extract(
        history_df, patients, work_folder(spark, "experiment")
    ).read()


def write_experiment_extract(
    readings: DataFrame, patients: DataFrame, location: str
) -> StoredTable:
    """Write the readings flagged for the experiment, with each patient's distress flags."""
    table = StoredTable(readings.sparkSession, location)
    rows_written = table.replace(get_experiment_readings(readings, patients))
    logger.info("wrote %d chosen readings to %s", rows_written, location)
    return table


def get_experiment_readings(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Join the experiment readings to the distress flags from each stay's preferred document."""
    experiment_readings = filter_with_stay_key(history).filter(
        F.col("isChosenForExperiment")
    )
    keyed_patients = patients.withColumnsRenamed(
        {"CPMRN": "cpmrn", "encounters": "encounter"}
    )
    stay_flags = (
        with_distress_flags(
            bloom_filter_by_keys(keyed_patients, experiment_readings, STAY_KEY)
        )
        .groupBy(*STAY_KEY)
        .agg(preferred_document_agg(*FLAG_COLUMNS).alias("document"))
        .select(*STAY_KEY, *(f"document.{name}" for name in ("_id", *FLAG_COLUMNS)))
    )
    elapsed_hours = hours_between("admissionTime", "vitalTimestamp").alias(
        "hours_since_admission"
    )
    return join_lookup(
        experiment_readings.select(*READING_KEY, elapsed_hours), stay_flags, STAY_KEY
    )


def readmission_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history and return baseline rates from the admitted patients' other stays."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    store = HistoryStore(spark, work_folder(spark, "history"))
    store.replace(conform_history(spark, data_dir))
    return compute_other_stay_baselines(patients, store)


def compute_other_stay_baselines(patients: DataFrame, store: HistoryStore) -> DataFrame:
    """Compute the time range and mean rates for each non-current stay of an admitted patient.

    These serve as baselines for readmitted patients. The lookup excludes the placeholder CPMRN,
    which is not a real patient, and documents without an encounter, whose current stay is unknown.
    Only the months that contain rows for these patients are scanned.
    """
    current_stays = materialize(
        admitted_stays(patients).filter(F.col("cpmrn") != PLACEHOLDER_CPMRN)
    )
    baselines = (
        filter_with_stay_key(store.read_stays(current_stays.select("cpmrn")))
        .groupBy(*STAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.min("vitalTimestamp").alias("first_time"),
            F.max("vitalTimestamp").alias("last_time"),
            F.avg("HR").alias("mean_hr"),
            F.avg("RR").alias("mean_rr"),
        )
    )
    return baselines.join(current_stays, list(STAY_KEY), "left_anti")


def refresh_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the next run would read, reject, insert and mark as discharged."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return preview_refresh(history_df, patients)


def preview_refresh(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Return a single row of counts for a dry run of the next refresh."""
    snapshot = filter_with_stay_key(vitals_snapshot(patients))
    inserts = unseen_readings(
        snapshot, bloom_filter_by_keys(history, admitted_stays(patients), STAY_KEY)
    )
    stay_counts = _sum_counts_by_stay(
        _history_counts(history),
        _snapshot_counts(patients),
        inserts.select(*STAY_KEY, F.lit(1).alias("rows_added")),
    )
    history_rows = F.col("history_rows")
    snapshot_rows = F.col("snapshot_rows")
    rows_to_discharge = F.when(
        has_stay_key() & (snapshot_rows == 0), history_rows - F.col("discharged_rows")
    )
    has_admitted_patients = F.sum("admitted_documents") > 0
    totals = {
        "patients_read": F.sum("admitted_documents"),
        "snapshot_rows": F.sum(snapshot_rows),
        "history_rows": F.sum(history_rows),
        "keyless_rows": F.sum(F.when(~has_stay_key(), history_rows + snapshot_rows)),
        "rows_added": F.sum("rows_added"),
        "rows_discharged": F.when(has_admitted_patients, F.sum(rows_to_discharge)),
        "stays_discharged": F.when(
            has_admitted_patients, F.count_if(rows_to_discharge > 0)
        ),
        "total_rows": F.sum(F.when(has_stay_key(), history_rows + F.col("rows_added"))),
    }
    return stay_counts.agg(
        *(F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items())
    )


def _sum_counts_by_stay(*count_dfs: DataFrame) -> DataFrame:
    """Sum count columns per stay across DataFrames with one pre-aggregated shuffle and no join."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs)
    count_cols = [name for name in unioned.columns if name not in STAY_KEY]
    sum_aggs = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    return unioned.groupBy(*STAY_KEY).agg(*sum_aggs)


def _history_counts(history: DataFrame) -> DataFrame:
    discharged_rows = F.col("isDischarged").cast("int").alias("discharged_rows")
    return history.select(*STAY_KEY, F.lit(1).alias("history_rows"), discharged_rows)


def _snapshot_counts(patients: DataFrame) -> DataFrame:
    return admitted(patients).select(
        *stay_key_columns(),
        F.lit(1).alias("admitted_documents"),
        F.array_size(F.filter("vitals", is_reading)).alias("snapshot_rows"),
    )


def latest_experiment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each stored stay is currently, or was ever, enrolled in the experiment."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return summarize_experiment_flags(history_df)


def summarize_experiment_flags(history: DataFrame) -> DataFrame:
    """Return each stay's latest experiment flag, ever-enrolled flag and first flagged timestamp."""
    is_chosen = F.col("isChosenForExperiment").eqNullSafe(True)
    return (
        filter_with_stay_key(history)
        .groupBy(*STAY_KEY)
        .agg(
            F.max("vitalTimestamp").alias("last_time"),
            latest_flag().alias("isChosenForExperiment"),
            F.bool_or(is_chosen).alias("ever_chosen"),
            F.min(F.when(is_chosen, F.col("vitalTimestamp"))).alias(
                "first_chosen_time"
            ),
        )
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that fail data quality checks, per hospital."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return build_quality_report(history_df)


def build_quality_report(history: DataFrame) -> DataFrame:
    """Count data quality issues per hospital.

    Checks for missing stay keys, null timestamps, pre-admission readings, null flags, duplicates
    and conflicting readings. Counts are rolled up by reading, then timestamp, then hospital, with
    each step pre-aggregated.
    """
    count_conditions = {
        "readings": F.lit(True),
        "keyless": ~has_stay_key(),
        "undated": F.col("vitalTimestamp").isNull(),
        "before_admission": F.col("vitalTimestamp") < F.col("admissionTime"),
        "blank_flags": F.col("isChosenForExperiment").isNull()
        | F.col("isDischarged").isNull(),
    }
    sum_aggs = [F.sum(name).alias(name) for name in count_conditions]
    reading_counts = history.groupBy("hospitalName", *READING_KEY).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    timestamp_counts = reading_counts.groupBy(
        "hospitalName", *STAY_KEY, "vitalTimestamp"
    ).agg(*sum_aggs, F.count("*").alias("rate_pairs"))
    has_key_and_time = F.col("keyless") + F.col("undated") == 0
    rate_pairs = F.col("rate_pairs")
    return timestamp_counts.groupBy("hospitalName").agg(
        *sum_aggs,
        F.sum(
            F.when(has_key_and_time, F.col("readings") - rate_pairs).otherwise(0)
        ).alias("repeats"),
        F.count_if(has_key_and_time & (rate_pairs > 1)).alias("conflicting_times"),
    )


def stay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's status: new, continuing or departed."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return classify_stays(history_df, patients)


def classify_stays(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Classify each stay as new, continuing or departed, and count rows a run would discharge."""
    stay_counts = filter_with_stay_key(
        _sum_counts_by_stay(_history_counts(history), _snapshot_counts(patients))
    )
    history_rows = F.col("history_rows")
    snapshot_rows = F.col("snapshot_rows")
    status = (
        F.when(snapshot_rows == 0, "departed")
        .when(history_rows == 0, "new")
        .otherwise("continuing")
    )
    return stay_counts.filter(history_rows + snapshot_rows > 0).select(
        *STAY_KEY,
        status.alias("status"),
        "history_rows",
        "snapshot_rows",
        F.when(snapshot_rows == 0, history_rows - F.col("discharged_rows"))
        .otherwise(0)
        .alias("rows_to_mark"),
    )


def stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings that have since been corrected or withdrawn in the source."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return find_stale_readings(history_df, patients)


def find_stale_readings(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Find history rows of admitted stays that are no longer in the source.

    Merges never delete these rows. A row is ``corrected`` if the source has another reading for
    the same stay and timestamp, and ``withdrawn`` otherwise.
    """
    snapshot = filter_with_stay_key(vitals_snapshot(patients))
    admitted_history = semi_join_by_keys(
        history.select(*READING_KEY), admitted_stays(patients), STAY_KEY
    )
    join_keys = (*STAY_KEY, "vitalTimestamp")
    source_keys = (
        snapshot.select(*join_keys).distinct().withColumn("charted", F.lit(True))
    )
    stale_rows = join_lookup(
        unseen_readings(admitted_history, snapshot), source_keys, join_keys
    )
    reason = F.when(F.col("charted"), "corrected").otherwise("withdrawn")
    return stale_rows.select(*READING_KEY, reason.alias("reason"))


def false_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays treated as discharged even though the patient is still admitted."""
    history_df = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return find_false_discharges(history_df, patients)


def find_false_discharges(history: DataFrame, patients: DataFrame) -> DataFrame:
    """Find admitted stays that are marked as discharged, or will be by the next run.

    ``no_readings``: the stay has no verified readings left, so the next run would discharge it.
    ``returned``: the stay was missing from an earlier run, and its old rows remain discharged.
    """
    stay_counts = filter_with_stay_key(
        _sum_counts_by_stay(_history_counts(history), _snapshot_counts(patients))
    )
    is_admitted_and_stored = (F.col("admitted_documents") > 0) & (
        F.col("history_rows") > 0
    )
    has_no_readings = F.col("snapshot_rows") == 0
    affected_stays = stay_counts.filter(
        is_admitted_and_stored & (has_no_readings | (F.col("discharged_rows") > 0))
    )
    return affected_stays.select(
        *STAY_KEY,
        F.when(has_no_readings, "no_readings").otherwise("returned").alias("reason"),
        "admitted_documents",
        "history_rows",
        "discharged_rows",
    )
