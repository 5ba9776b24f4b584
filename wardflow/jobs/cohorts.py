"""Jobs that build CSV base tables, feature tables and match reports from cohort bed lists."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.keywords import NOTE_HEADINGS
from wardflow.functions.values import any_of, identifier, parse_iso_date, to_utc_date
from wardflow.jobs.exports import ingest_export
from wardflow.operators.cohorts import (
    COHORT_TO_PATIENT_COLUMNS,
    PATIENT_TO_COHORT_COLUMNS,
    build_cohort_feature_table,
    get_cohort_patients,
    join_cohort_columns,
)
from wardflow.operators.distress import (
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    FLAGS,
    with_distress_flags,
)
from wardflow.operators.joins import join_lookup
from wardflow.operators.patients import (
    as_written,
    deduplicate_column_names,
    with_note_values,
)
from wardflow.schemas import BED_KEY, CSV_FILE_SCHEMA, COHORT_BED_KEY, PATIENT_SCHEMA
from wardflow.session import DUPLICATE_KEYS_SETTING, materialize, work_folder
from wardflow.sources import readers
from wardflow.sources.csv_files import (
    get_valid_cohort_files,
    check_cohort_files,
    parse_cohort_records,
    header_names,
    get_rejected_cohort_files,
    parse_full_cohort_records,
)
from wardflow.sources.readers import (
    JSON_LINES,
    read_export,
    read_patients,
    require_bed_columns,
)
from wardflow.sources.stored import StoredTable, export_csv

logger = logging.getLogger(__name__)

_OCCUPANT_COLUMNS = (
    "_id",
    "CPMRN",
    "encounters",
    *BED_KEY,
    "isCurrentlyAdmitted",
    "ICUAdmitDate",
    "name",
)
_PREVIEW_COLUMNS = (
    "apacheScore",
    "address.town",
    "address.area.code",
    "transferHistory",
    "vitals",
    "orders.active.medications",
    "orders.completed.medications",
)

# Number of hash partitions for cohort features, regardless of how many files are uploaded.
NUM_LIST_BUCKETS = 32


@dataclass(frozen=True)
class CohortResult:
    """Row counts and output tables of a cohort job, with column types preserved."""

    rows_read: int
    rows_matched: int
    base: DataFrame = field(repr=False)
    features: DataFrame | None = field(default=None, repr=False)


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cohort bed list as strings and check that it has the three bed key columns."""
    return readers.read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")


def read_cohort_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the uploaded cohort files, reporting files missing a bed key column."""
    files = spark.read.schema(CSV_FILE_SCHEMA).parquet(
        f"{data_dir}/cohort_files.parquet"
    )
    return validate_bed_lists(files, work_folder(spark, "refused-lists"))


def validate_bed_lists(files: DataFrame, rejected_location: str) -> DataFrame:
    """Return records from valid files, and write out rejected files with their missing columns."""
    rejected_count = export_csv(get_rejected_cohort_files(files), rejected_location)
    if rejected_count:
        logger.warning(
            "%d bed lists lack a bed column; see %s", rejected_count, rejected_location
        )
    return parse_cohort_records(files)


def cohort_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one occupant per matched cohort bed."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    cohort = readers.read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    return get_cohort_patients(patients, cohort).select(*_OCCUPANT_COLUMNS)


def cohort_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort base table as CSV and return its main columns."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    cohort = readers.read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    base = write_cohort_base(patients, cohort, work_folder(spark, "cohort-base")).base
    cohort_columns = ("study_arm", "enrolled_on", "name_csv", "remarks")
    return base.select(
        *_OCCUPANT_COLUMNS,
        F.col("`age.year`").alias("age_year"),
        *NOTE_HEADINGS,
        *cohort_columns,
    )


def write_cohort_base(
    patients: DataFrame, cohort: DataFrame, location: str, list_columns: bool = True
) -> CohortResult:
    """Write the cohort base table with one row per matched cohort row.

    If ``list_columns`` is false, omit the cohort's columns and write one row per matched bed.
    """
    require_bed_columns(cohort)
    occupants = materialize(with_note_values(get_cohort_patients(patients, cohort)))
    joined = join_cohort_columns(occupants, cohort)
    base = as_written(joined if list_columns else occupants)
    rows_written = export_csv(base, location)
    rows_matched = rows_written if list_columns else joined.count()
    return _log_result(CohortResult(cohort.count(), rows_matched, base))


def _log_result(result: CohortResult) -> CohortResult:
    level = logging.INFO if result.rows_matched else logging.WARNING
    logger.log(
        level, "%d of %d list rows matched", result.rows_matched, result.rows_read
    )
    return result


def cohort_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base and feature tables as CSV and return the flags for each matched cohort row."""
    result = run_cohort_features(
        spark,
        f"{data_dir}/cohort_list.parquet",
        f"{data_dir}/patients.parquet",
        work_folder(spark, "cohort"),
        list_format="parquet",
    )
    cohort_columns = (*COHORT_BED_KEY, "study_arm", "enrolled_on", "remarks")
    return result.features.select(
        "_id", "name", "lastName", *FLAG_COLUMNS, *cohort_columns
    )


def run_cohort_features(
    spark: SparkSession,
    list_location: str,
    patients_location: str,
    output_location: str,
    *,
    list_format: str = "csv",
    patients_format: str = "parquet",
) -> CohortResult:
    """Write a cohort's ``base`` and ``features`` tables under ``output_location``.

    Both have one row per cohort row whose bed matches a patient document. Nothing is written if
    there are no matches.
    """
    cohort = readers.read_cohort(spark, list_location, list_format)
    patients = read_patients(spark, patients_location, patients_format)
    return _write_cohort_tables(patients, cohort, output_location)


def _write_cohort_tables(
    patients: DataFrame, cohort: DataFrame, output_location: str
) -> CohortResult:
    spark = patients.sparkSession
    occupants = with_note_values(get_cohort_patients(patients, cohort))
    occupants = materialize(with_distress_flags(occupants))
    base = as_written(join_cohort_columns(occupants.drop(*FLAG_COLUMNS), cohort))
    features = build_cohort_feature_table(occupants, cohort)
    rows_matched = 0
    if not occupants.isEmpty():
        StoredTable(spark, f"{output_location}/base", "csv").replace(base)
        rows_matched = StoredTable(spark, f"{output_location}/features", "csv").replace(
            features
        )
    return _log_result(CohortResult(cohort.count(), rows_matched, base, features))


def export_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export, write the cohort tables and return the flags with preview columns."""
    spark.conf.set(
        DUPLICATE_KEYS_SETTING, spark.conf.get(DUPLICATE_KEYS_SETTING, "true")
    )
    result = run_cohort_from_export(
        spark,
        f"{data_dir}/cohort_list.parquet",
        f"{data_dir}/patient_export.parquet",
        work_folder(spark, "cohort"),
        list_format="parquet",
        export_format="parquet",
    )
    preview_exprs = {name: F.lit(None).cast("string") for name in _PREVIEW_COLUMNS}
    for name in preview_exprs.keys() & result.base.columns:
        preview_exprs[name] = F.nullif(identifier(name), F.lit(""))
    preview_columns = (
        expr.alias(name.replace(".", "_")) for name, expr in preview_exprs.items()
    )
    documents = result.base.select("_id", *preview_columns).dropDuplicates(["_id"])
    cohort_flags = result.features.select(
        "_id", *COHORT_BED_KEY, "study_arm", *FLAG_COLUMNS
    )
    return join_lookup(cohort_flags, documents, ["_id"])


def run_cohort_from_export(
    spark: SparkSession,
    list_location: str,
    export_location: str,
    output_location: str,
    *,
    list_format: str = "csv",
    export_format: str = JSON_LINES,
) -> CohortResult:
    """Ingest an export into ``patients`` under ``output_location`` and write the cohort tables.

    The base table has a column for every retained field of the matched documents. Both tables
    preserve arrays in full.
    """
    cohort = readers.read_cohort(spark, list_location, list_format)
    patients_table = StoredTable(spark, f"{output_location}/patients")
    ingest_export(read_export(spark, export_location, export_format), patients_table)
    return _write_cohort_tables(patients_table.read(), cohort, output_location)


def multi_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features for every uploaded cohort file and return each matched record's flags."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    files = spark.read.schema(CSV_FILE_SCHEMA).parquet(
        f"{data_dir}/cohort_files.parquet"
    )
    features = write_features_per_list(patients, files, work_folder(spark, "cohorts"))
    study_arm = F.col("own_cells")["study_arm"].alias("study_arm")
    return features.select("file_path", "record_no", "_id", study_arm, *FLAG_COLUMNS)


def write_features_per_list(
    patients: DataFrame, files: DataFrame, location: str
) -> DataFrame:
    """Write features for multiple cohort files in one batch and return a combined DataFrame.

    Each file's original columns are stored in the ``own_cells`` map, which
    :func:`read_list_features` expands when reading that file's rows from ``features``. ``report``
    has one row per file with its read and matched record counts and any missing bed key columns.
    Files missing a bed key column are skipped.
    """
    spark = files.sparkSession
    records = materialize(_parse_records_with_cell_map(files))
    occupants = materialize(with_distress_flags(get_cohort_patients(patients, records)))
    features = build_cohort_feature_table(occupants, records)
    if not occupants.isEmpty():
        bucketed = features.withColumn("bucket", _bucket(F.col("file_path")))
        clustered = bucketed.hint("rebalance", "bucket")
        clustered = clustered.sortWithinPartitions("bucket", "file_path", "record_no")
        StoredTable(spark, f"{location}/features", "csv").replace(clustered, ["bucket"])
    StoredTable(spark, f"{location}/report", "csv").replace(
        build_bed_list_report(files, records, occupants)
    )
    return features


def _parse_records_with_cell_map(files: DataFrame) -> DataFrame:
    headers = get_valid_cohort_files(files).select(
        "file_path", header_names().alias("names")
    )
    records = join_lookup(
        parse_full_cohort_records(files), headers, ["file_path"], "inner"
    )
    entries = F.zip_with(
        "names",
        "cells",
        lambda name, cell: F.struct(name.alias("name"), F.when(cell != "", cell)),
    )
    named_entries = F.filter(entries, lambda entry: entry["name"] != "")
    return records.withColumn("own_cells", F.map_from_entries(named_entries)).drop(
        "names", "cells"
    )


def _bucket(file_path: Column) -> Column:
    return F.pmod(F.xxhash64(file_path), F.lit(NUM_LIST_BUCKETS))


def build_bed_list_report(
    files: DataFrame, records: DataFrame, occupants: DataFrame
) -> DataFrame:
    """Report the missing bed key columns and the read and matched record counts for each file."""
    occupant_ids = occupants.select(*BED_KEY, "_id").toDF(*COHORT_BED_KEY, "_id")
    counts = (
        join_lookup(records, occupant_ids, COHORT_BED_KEY)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("records_read"), F.count("_id").alias("records_matched")
        )
    )
    validation_results = check_cohort_files(files).select(
        "file_path", "missing_columns"
    )
    return validation_results.join(counts, "file_path", "left").fillna(0)


def cohort_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cohort bed matches a patient, with a reason for unmatched beds."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    cohort = readers.read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    return build_match_report(patients, cohort)


def build_match_report(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Report whether each cohort bed matches a patient, with a reason for unmatched beds.

    A bed is ``misspelled`` if it matches only after normalizing case, surrounding spaces, leading
    zeros and the trailing ``.0`` added by spreadsheets.
    """
    hospital, unit, bed = (F.lower(F.trim(name)) for name in BED_KEY)
    bed_number = F.ltrim(F.regexp_replace(bed, r"\.0\z", ""), F.lit("0"))
    normalized_key = F.struct(hospital, unit, bed_number).alias("tidy")
    patient_beds = (
        patients.dropna(subset=list(BED_KEY))
        .groupBy(*BED_KEY)
        .agg(
            F.count("*").alias("documents"),
            F.bool_or("isCurrentlyAdmitted").alias("occupied"),
        )
    )
    normalized_beds = (
        patient_beds.select(normalized_key)
        .distinct()
        .withColumn("similar", F.lit(True))
    )
    cohort_beds = (
        cohort.select(*COHORT_BED_KEY)
        .toDF(*BED_KEY)
        .groupBy(*BED_KEY)
        .agg(F.count("*").alias("listed"))
    )
    joined = cohort_beds.join(patient_beds, list(BED_KEY), "left").select(
        "*", normalized_key
    )
    outcome = (
        F.when(any_of(F.col(name).isNull() for name in BED_KEY), "incomplete")
        .when(F.col("occupied"), "admitted")
        .when(F.col("documents") > 0, "former")
        .when(F.col("similar"), "misspelled")
        .otherwise("unknown")
    )
    document_count = F.coalesce("documents", F.lit(0))
    return (
        join_lookup(joined, normalized_beds, ["tidy"])
        .select(
            *BED_KEY,
            "listed",
            document_count.alias("documents"),
            outcome.alias("outcome"),
        )
        .withColumnsRenamed(PATIENT_TO_COHORT_COLUMNS)
    )


def cohort_occupant_at_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort row with the patient who occupied its bed on the enrolment date."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    cohort = readers.read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    cohort = cohort.select(*COHORT_BED_KEY, "study_arm", "enrolled_on")
    return find_occupants_at_enrolment(patients, cohort)


def find_occupants_at_enrolment(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Join each cohort row to the patient who occupied its bed on the ``enrolled_on`` date.

    Multiple ``candidates`` are resolved by latest admission, then lowest id. Documents are
    pre-aggregated by bed and date range, and the cohort to one set of dates per bed, so the cost
    per bed is bounded by the distinct dates rather than the row count.
    """
    enrolments = cohort.withColumnsRenamed(COHORT_TO_PATIENT_COLUMNS).withColumn(
        "_day", parse_iso_date(F.col("enrolled_on"))
    )
    days_by_bed = enrolments.groupBy(*BED_KEY).agg(F.collect_set("_day").alias("days"))
    date_columns = to_utc_date("ICUAdmitDate").alias("came"), to_utc_date(
        "ICUDischargeDate"
    ).alias("went")
    latest_admission = F.min(F.struct(-F.unix_micros("ICUAdmitDate"), "_id"))
    stay_intervals = (
        patients.filter(F.col("ICUAdmitDate").isNotNull())
        .groupBy(*BED_KEY, *date_columns)
        .agg(F.count("*").alias("documents"), latest_admission.alias("best"))
    )
    admit_date = F.col("came")
    discharge_date = F.col("went")
    days_in_stay = F.filter(
        "days",
        lambda day: (day >= admit_date)
        & (discharge_date.isNull() | (day <= discharge_date)),
    )
    occupants = (
        join_lookup(stay_intervals, days_by_bed, BED_KEY, "inner")
        .select(*BED_KEY, F.explode(days_in_stay).alias("_day"), "documents", "best")
        .groupBy(*BED_KEY, "_day")
        .agg(F.min("best")["_id"].alias("_id"), F.sum("documents").alias("candidates"))
    )
    joined = join_lookup(enrolments, occupants, [*BED_KEY, "_day"]).fillna(
        0, subset=["candidates"]
    )
    return joined.drop("_day").withColumnsRenamed(PATIENT_TO_COHORT_COLUMNS)


def study_arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare study arms by size, mean age and flag rates."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    cohort = readers.read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    return compute_arm_balance(patients, cohort)


def compute_arm_balance(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute each study arm's patient count, overlap with other arms, mean age and flag rates."""
    assignments = (
        cohort.withColumnsRenamed(COHORT_TO_PATIENT_COLUMNS)
        .select(*BED_KEY, "study_arm")
        .distinct()
    )
    arm_counts = assignments.groupBy(*BED_KEY).agg(F.count("*").alias("arms"))
    patients_with_flags = with_distress_flags(get_cohort_patients(patients, cohort))
    occupants = patients_with_flags.select(*BED_KEY, "age.year", *FLAG_COLUMNS).join(
        arm_counts, list(BED_KEY)
    )
    arm_members = join_lookup(assignments, occupants, BED_KEY, "inner")
    return arm_members.groupBy("study_arm").agg(
        F.count("*").alias("patients"),
        F.count_if(F.col("arms") > 1).alias("shared_patients"),
        F.avg("year").alias("mean_age"),
        *(
            F.avg(F.col(FLAGS[flag]).cast("int")).alias(f"{flag}_share")
            for flag in FLAGS
        ),
    )


def read_list_features(spark: SparkSession, location: str, file_path: str) -> DataFrame:
    """Read one cohort file's features and original columns, scanning only its partition."""
    features = StoredTable(spark, f"{location}/features").read()
    bucket_rows = features.filter(F.col("bucket") == _bucket(F.lit(file_path)))
    file_rows = bucket_rows.filter(F.col("file_path") == file_path)
    header = [
        name
        for row in file_rows.select("own_cells").take(1)
        for name in json.loads(row[0])
    ]
    extra_columns = [name for name in header if name not in FEATURE_COLUMNS]
    fixed_columns = [*FEATURE_COLUMNS, "record_no"]
    cell_map = F.from_json("own_cells", "map<string, string>")
    extra_exprs = (
        cell_map[name].alias(alias)
        for name, alias in zip(
            extra_columns, deduplicate_column_names(extra_columns, fixed_columns)
        )
    )
    return file_rows.select(*map(identifier, fixed_columns), *extra_exprs)
