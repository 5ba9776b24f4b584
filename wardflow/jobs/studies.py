"""Study-level jobs: output tables for each uploaded bed list, and experiment outcomes."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.values import (
    collection_literal,
    identifier,
    parse_iso_date,
    let,
    to_utc_date,
)
from wardflow.jobs.cohorts import build_bed_list_report, find_occupants_at_enrolment
from wardflow.jobs.patients import PLACEHOLDER_CPMRN
from wardflow.operators.cohorts import COLLISION_SUFFIX, get_cohort_patients
from wardflow.operators.distress import (
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    project_features,
    with_distress_flags,
)
from wardflow.operators.history import TIME_COLUMN, dated, filter_with_stay_key
from wardflow.operators.joins import join_lookup, bloom_filter_by_keys
from wardflow.operators.patients import as_written, with_note_values
from wardflow.operators.vitals import stay_key_columns
from wardflow.schemas import (
    BED_KEY,
    CSV_FILE_SCHEMA,
    HISTORY_SCHEMA,
    COHORT_BED_KEY,
    PATIENT_SCHEMA,
    READING_KEY,
    STAY_KEY,
    TEXT,
)
from wardflow.session import materialize, work_folder
from wardflow.sources.csv_files import (
    get_valid_cohort_files,
    header_names,
    quoted,
    parse_full_cohort_records,
)
from wardflow.sources.csv_scan import read_csv
from wardflow.sources.formats import to_csv_line
from wardflow.sources.readers import read_cohort
from wardflow.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# Lists with more records are split across tasks, each writing its own file with a header.
RECORDS_PER_TASK = 10_000


def study_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each uploaded list's base and feature tables and return how its cells map to them."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    files = spark.read.schema(CSV_FILE_SCHEMA).parquet(
        f"{data_dir}/cohort_files.parquet"
    )
    return write_study_tables(patients, files, work_folder(spark, "studies"))


def write_study_tables(
    patients: DataFrame, files: DataFrame, location: str
) -> DataFrame:
    """Write a base table and a feature table for each bed list, including its uploaded columns.

    All lists are processed together regardless of their headers: each record is held as an array of
    cells and written as a preformatted CSV line. Both tables have one row per record that matches a
    patient. The base table has the patient columns, then the uploaded columns except the bed key;
    colliding names get a ``_csv`` suffix. The feature table has the feature columns, then the
    uploaded columns whose names do not collide with them.

    Use :func:`get_study_folder` to locate a list's tables. A list with no matches has no tables.
    ``report`` holds each file's counts of records read and matched, and its missing bed columns.

    Returns one row per matched record and named uploaded column: the column's 1-based ``position``,
    its ``column_name`` and ``base_column``, the record's ``list_cell``, and ``feature_cell``, the
    feature table's value for that column name if it is a non-empty string.
    """
    spark = files.sparkSession
    records = materialize(parse_full_cohort_records(files))
    occupants = with_note_values(get_cohort_patients(patients, records))
    occupants = materialize(with_distress_flags(occupants))
    base = as_written(occupants.drop(*FLAG_COLUMNS))
    features = project_features(occupants)

    column_mappings = get_valid_cohort_files(files).select(
        "file_path", _uploaded_columns(base.columns)
    )
    beds = occupants.select(*BED_KEY, "_id").toDF(*COHORT_BED_KEY, "_id")
    records_with_id = join_lookup(records, beds, COHORT_BED_KEY, "inner").drop(
        *COHORT_BED_KEY
    )
    matched = materialize(
        _shuffle_join(records_with_id, column_mappings, "file_path", "inner")
    )
    if not occupants.isEmpty():
        for name, table in (("base", base), ("features", features)):
            lines = _build_csv_lines(matched, table, f"in_{name}")
            StoredTable(spark, f"{location}/{name}", "text").replace(lines, ["list"])
    report = build_bed_list_report(files, records, occupants).withColumn(
        "list", _list_id()
    )
    list_count = StoredTable(spark, f"{location}/report", "csv").replace(report)
    logger.info("read %d bed lists; see %s/report", list_count, location)
    return _extract_uploaded_cells(matched, features)


def get_study_folder(
    spark: SparkSession, location: str, table: str, file_path: str
) -> str:
    """Return the partition directory with the CSV files of a list's ``base`` or ``features`` table."""
    (table_path,) = StoredTable(spark, f"{location}/{table}").paths()
    return f"{table_path}/list={hashlib.sha256(file_path.encode()).hexdigest()}"


def read_study_table(
    spark: SparkSession, location: str, table: str, file_path: str
) -> DataFrame:
    """Read a list's ``base`` or ``features`` table as string columns named by its CSV header."""
    return read_csv(spark, get_study_folder(spark, location, table, file_path))


def _list_id() -> Column:
    return F.sha2("file_path", 256)


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Force a sort-merge join so a lookup of large strings or arrays never reaches the driver.

    Spark estimates a string at 20 bytes and an array at one element. It would underestimate such a
    lookup and broadcast it, even if it holds the full document of every listed patient.
    """
    return join_lookup(df, lookup.hint("merge"), [key], how)


def _uploaded_columns(base_columns: Sequence[str]) -> Column:
    """Build a file's ``columns`` array: each named column's index and name in each output table."""
    base_names = collection_literal(base_columns, "array<string>")
    feature_names = collection_literal(FEATURE_COLUMNS, "array<string>")
    suffix = F.lit(COLLISION_SUFFIX)

    def build_mappings(names: Column) -> Column:
        def map_column(name: Column, index: Column) -> Column:
            suffix_counts = F.sequence(F.lit(1), F.size(names) + F.size(base_names))
            suffixed = F.transform(
                suffix_counts, lambda count: F.concat(name, F.repeat(suffix, count))
            )
            unique_name = F.array_except(suffixed, F.concat(names, base_names))[0]
            name_in_base = F.when(
                F.array_contains(base_names, name), unique_name
            ).otherwise(name)
            return F.struct(
                index.alias("place"),
                name.alias("name"),
                F.when(~name.isin(*COHORT_BED_KEY), name_in_base).alias("in_base"),
                F.when(~F.array_contains(feature_names, name), name).alias(
                    "in_features"
                ),
            )

        return F.filter(
            F.transform(names, map_column), lambda mapping: mapping["name"] != ""
        )

    return let(header_names(), build_mappings).alias("columns")


def _build_csv_lines(
    matched: DataFrame, table: DataFrame, name_field: str
) -> DataFrame:
    """Build CSV lines from a patient's ``table`` row and the uploaded columns with ``name_field`` set.

    Within each partition, a list's lines start with a header and are sorted by record number.
    """
    included_columns = F.filter(
        "columns", lambda column: column[name_field].isNotNull()
    )

    def build_line(prefix: Column, get_cell: Callable[[Column], Column]) -> Column:
        cells = F.transform(
            included_columns, lambda column: let(get_cell(column), quoted)
        )
        return F.concat_ws(",", prefix, cells).alias("value")

    num_partitions = int(matched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_key = F.hash("file_path") + F.floor(F.col("record_no") / RECORDS_PER_TASK)
    matched = matched.withColumns(
        {"list": _list_id(), "task": F.pmod(partition_key, num_partitions).cast("int")}
    )
    patient_header = F.transform(
        collection_literal(table.columns, "array<string>"), quoted
    )
    headers = matched.select(
        "list",
        "task",
        F.lit(0).alias("record_no"),
        build_line(patient_header, lambda column: column[name_field]),
    )
    rows = _shuffle_join(
        matched, table.select("_id", to_csv_line(table).alias("patient")), "_id"
    )
    rows = rows.select(
        "list",
        "task",
        "record_no",
        build_line(F.col("patient"), lambda column: F.get("cells", column["place"])),
    )
    lines = (
        headers.distinct().union(rows).repartitionById(num_partitions, F.col("task"))
    )
    return lines.sortWithinPartitions("list", "record_no").select("list", "value")


def _extract_uploaded_cells(matched: DataFrame, features: DataFrame) -> DataFrame:
    string_columns = [field.name for field in features.schema if field.dataType == TEXT]
    values_by_name = F.map_from_arrays(
        F.lit(string_columns), F.array(*map(identifier, string_columns))
    )
    joined = _shuffle_join(
        matched, features.select("_id", values_by_name.alias("texts")), "_id"
    )
    uploaded_value = F.nullif(F.get("cells", "place"), F.lit(""))
    patient_value = F.nullif(F.col("texts")[F.col("name")], F.lit(""))
    return joined.select("*", F.inline("columns")).select(
        "file_path",
        "record_no",
        (F.col("place") + 1).alias("position"),
        "_id",
        F.col("name").alias("column_name"),
        F.col("in_base").alias("base_column"),
        uploaded_value.alias("list_cell"),
        F.when(F.col("in_features").isNull(), patient_value)
        .otherwise(uploaded_value)
        .alias("feature_cell"),
    )


def study_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study arm's mean heart and respiratory rates before and after enrolment."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    cohort = read_cohort(spark, f"{data_dir}/cohort_list.parquet", "parquet")
    history = spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/vitals_history.parquet"
    )
    return compute_arm_outcomes(
        compute_participant_means(participants(patients, cohort), history)
    )


def participants(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return one row per stay and ``study_arm`` in a bed list, with the earliest ``enrolled`` date.

    Each list row is matched to the bed's occupant on its enrolment date. Rows with no match, or
    whose patient has a missing or placeholder stay key, are dropped.
    """
    enrolments = cohort.select(*COHORT_BED_KEY, "study_arm", "enrolled_on")
    stays = filter_with_stay_key(patients.select("_id", *stay_key_columns()))
    registered_stays = stays.filter(F.col("cpmrn") != PLACEHOLDER_CPMRN)
    matched = join_lookup(
        find_occupants_at_enrolment(patients, enrolments),
        registered_stays,
        ["_id"],
        "inner",
    )
    first_enrolment = F.min(parse_iso_date(F.col("enrolled_on"))).alias("enrolled")
    return matched.groupBy(*STAY_KEY, "study_arm").agg(first_enrolment)


def compute_participant_means(enrolments: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the mean ``before`` and ``after`` the enrolment date per participant and ``measure``.

    Dates are UTC, and the enrolment date is excluded from both periods. Readings are deduplicated
    and then pre-aggregated by day, so a long stay contributes only a few rows to the join.
    """
    enrolments = materialize(enrolments)
    readings = (
        bloom_filter_by_keys(dated(history), enrolments, STAY_KEY)
        .select(*READING_KEY)
        .distinct()
    )
    daily_aggs = (
        F.struct(F.sum(measure).alias("sum"), F.count(measure).alias("count")).alias(
            measure
        )
        for measure in ("HR", "RR")
    )
    daily_totals = readings.groupBy(
        *STAY_KEY, to_utc_date(TIME_COLUMN).alias("day")
    ).agg(*daily_aggs)
    day = F.col("day")
    enrolment_date = F.col("enrolled")

    def compute_period_means(measure: str) -> Column:
        def compute_mean(in_period: Column) -> Column:
            total, count = (
                F.sum(F.when(in_period, F.col(measure)[field]))
                for field in ("sum", "count")
            )
            return F.try_divide(total, count)

        return F.struct(
            compute_mean(day < enrolment_date).alias("before"),
            compute_mean(day > enrolment_date).alias("after"),
        )

    participant_key = [*STAY_KEY, "study_arm"]
    return (
        enrolments.join(daily_totals, list(STAY_KEY), "left")
        .groupBy(participant_key)
        .agg(
            compute_period_means("HR").alias("HR"),
            compute_period_means("RR").alias("RR"),
        )
        .unpivot(participant_key, ["HR", "RR"], "measure", "means")
        .select(*participant_key, "measure", "means.*")
    )


def compute_arm_outcomes(participant_means: DataFrame) -> DataFrame:
    """Average the before and after means per arm and measure, over participants who have both.

    ``change_se`` is the standard error of the mean change; it is null for fewer than two pairs.
    """
    change = F.col("after") - F.col("before")
    return participant_means.groupBy("study_arm", "measure").agg(
        F.count("*").alias("participants"),
        F.count(change).alias("paired"),
        F.avg(F.when(change.isNotNull(), F.col("before"))).alias("mean_before"),
        F.avg(F.when(change.isNotNull(), F.col("after"))).alias("mean_after"),
        F.try_divide(F.stddev_samp(change), F.sqrt(F.count(change))).alias("change_se"),
    )
