"""Jobs on the patient collection: base tables, beds, the census, record linkage and sampling."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.keywords import NOTE_HEADINGS
from wardflow.functions.values import DAY, period_number
from wardflow.operators.distress import FLAG_COLUMNS, with_distress_flags
from wardflow.operators.joins import connected_components, join_lookup
from wardflow.operators.patients import (
    admitted,
    append_patients,
    base_table,
    patient_in_bed,
    preferred_document_agg,
    with_note_values,
)
from wardflow.operators.sequences import SlicedWindows, apply_with_skew_handling
from wardflow.operators.vitals import is_reading
from wardflow.schemas import BED_KEY, PATIENT_SCHEMA, UNIT_KEY
from wardflow.session import materialize, work_folder
from wardflow.sources.formats import flatten_for_csv
from wardflow.sources.readers import read_patients
from wardflow.sources.stored import StoredTable, export_csv

logger = logging.getLogger(__name__)

DEFAULT_BED = ("Quorvane Central", "MICU 1", "01")

_IDENTITY_COLUMNS = ("_id", "CPMRN", "encounters", *BED_KEY)
_REGISTER_COLUMNS = (
    *_IDENTITY_COLUMNS,
    "isCurrentlyAdmitted",
    "ICUAdmitDate",
    "name",
    "lastName",
)
_BASE_COLUMNS = (
    *_IDENTITY_COLUMNS,
    "ICUAdmitDate",
    "name",
    "lastName",
    "age_year",
    *NOTE_HEADINGS,
)

# Leading bits of the sampling hash that split each hospital into 2**_SLICE_BITS even slices.
_SLICE_BITS = 10

# Placeholder network record number, shared by many patients until they are registered.
PLACEHOLDER_CPMRN = "CP-UNREGISTERED"


@dataclass(frozen=True)
class BedLookupResult:
    """Whether a document matched the bed and, if so, that patient's feature row."""

    found: bool
    features: DataFrame = field(repr=False)


@dataclass(frozen=True)
class AddBedResult:
    """Whether a document matched the bed, and the base table with any matched row appended."""

    found: bool
    base: DataFrame = field(repr=False)


def scan_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifying columns and its counts of vitals, reports and notes."""
    return read_patients(spark, f"{data_dir}/patients.parquet").select(
        *_REGISTER_COLUMNS,
        F.array_size("vitals").alias("vitals_entries"),
        F.array_size("documents.label").alias("lab_reports"),
        F.array_size("notes.finalNotes").alias("final_notes"),
    )


def admitted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently admitted patients."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return admitted(patients).select(*_REGISTER_COLUMNS)


def lookup_by_bed(
    spark: SparkSession, data_dir: str, bed: tuple[str, str, str] = DEFAULT_BED
) -> DataFrame:
    """Return the current or most recent occupant of a bed."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return patient_in_bed(patients, *bed).select(*_REGISTER_COLUMNS)


def bed_features(
    spark: SparkSession, data_dir: str, bed: tuple[str, str, str] = DEFAULT_BED
) -> DataFrame:
    """Return the note values and distress flags of the patient in a bed."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return look_up_bed(patients, *bed).features


def look_up_bed(
    patients: DataFrame, hospital: str, unit: str, bed: str | int
) -> BedLookupResult:
    """Look up the note values and flags of a bed's current or most recent occupant."""
    occupant = with_distress_flags(
        with_note_values(patient_in_bed(patients, hospital, unit, bed))
    )
    output_columns = ("_id", "name", "lastName", *NOTE_HEADINGS, *FLAG_COLUMNS)
    features = materialize(occupant.select(*output_columns))
    found = not features.isEmpty()
    if not found:
        logger.warning("no document for bed %s of %s, %s", bed, unit, hospital)
    return BedLookupResult(found, features)


def bed_occupants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bed's occupant and the number of documents that reference the bed."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    occupant_fields = ("CPMRN", "isCurrentlyAdmitted", "ICUAdmitDate")
    beds = (
        patients.dropna(subset=list(BED_KEY))
        .groupBy(*BED_KEY)
        .agg(
            preferred_document_agg(*occupant_fields).alias("occupant"),
            F.count("*").alias("documents"),
            F.count_if("isCurrentlyAdmitted").alias("admitted_documents"),
        )
    )
    occupant_columns = (f"occupant.{name}" for name in ("_id", *occupant_fields))
    return beds.select(*BED_KEY, *occupant_columns, "documents", "admitted_documents")


def admitted_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main base table columns of admitted patients, with diagnosis and summary notes."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    base = base_table(admitted(patients))
    return base.withColumnRenamed("age.year", "age_year").select(*_BASE_COLUMNS)


def add_bed_patient(
    spark: SparkSession,
    data_dir: str,
    beds: Sequence[tuple[str, str, str]] = (DEFAULT_BED, (*DEFAULT_BED[:2], "999")),
) -> DataFrame:
    """Append each bed's occupant to the base table of admitted patients, flagged as ``added``."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    base = base_table(admitted(patients)).withColumn("added", F.lit(False))
    for bed in beds:
        base = append_bed_patient(base, patients, *bed).base
    is_added = F.col("added").isNull().alias("added")
    return base.withColumnRenamed("age.year", "age_year").select(
        *_BASE_COLUMNS, is_added
    )


def append_bed_patient(
    base: DataFrame, patients: DataFrame, hospital: str, unit: str, bed: str | int
) -> AddBedResult:
    """Append a bed's current or most recent occupant to a base table, without deduplicating.

    Columns are matched by name, and those missing from either side are filled with nulls.
    """
    occupant = materialize(base_table(patient_in_bed(patients, hospital, unit, bed)))
    found = not occupant.isEmpty()
    logger.info(
        "bed %s of %s, %s: %s", bed, unit, hospital, "added" if found else "not found"
    )
    return AddBedResult(found, append_patients(base, occupant) if found else base)


def export_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the base table of all patients as CSV and read its main columns back."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    location = work_folder(spark, "base")
    base = base_table(patients)
    exported = (
        StoredTable(spark, location).read()
        if export_csv(base, location)
        else flatten_for_csv(base)
    )
    note_columns = (
        F.from_json(name, "array<string>").alias(name) for name in NOTE_HEADINGS
    )
    return exported.select(
        *_REGISTER_COLUMNS, F.col("`age.year`").alias("age_year"), *note_columns
    )


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients present, admitted, discharged and monitored per unit and day."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return compute_daily_census(patients)


def compute_daily_census(patients: DataFrame) -> DataFrame:
    """Count patients present, admitted, discharged and with a verified reading per unit and UTC day.

    For an admitted patient without a discharge date, the stay ends at the table's latest admission.
    Documents without a start or an end, or that end before they start, are ignored. Each document
    emits events only for its start, its end and its charted days. Occupancy is a running total of
    starts minus ends, so a long stay costs no more to process than a short one.
    """
    latest_admission = patients.select(F.max("ICUAdmitDate")).scalar()
    stay_end = F.coalesce(
        "ICUDischargeDate", F.when(F.col("isCurrentlyAdmitted"), F.col("now"))
    )
    stays = (
        patients.withColumn("now", latest_admission)
        .filter(stay_end >= F.col("ICUAdmitDate"))
        .select(
            *UNIT_KEY,
            "vitals",
            F.col("ICUDischargeDate").isNotNull().alias("is_discharged"),
            period_number("ICUAdmitDate", DAY).alias("first_day"),
            period_number(stay_end, DAY).alias("last_day"),
        )
    )

    def build_event(day: Column, event_type: Column) -> Column:
        return F.struct(day.alias("day"), event_type.alias("event"))

    first_day = F.col("first_day")
    last_day = F.col("last_day")
    reading_days = F.transform(
        F.coalesce("vitals", F.array()),
        lambda entry: F.when(is_reading(entry), period_number(entry["timestamp"], DAY)),
    )
    charted_days = F.filter(
        F.array_distinct(reading_days), lambda day: day.between(first_day, last_day)
    )
    end_event_type = F.when(F.col("is_discharged"), "discharged").otherwise("still in")
    events = F.concat(
        F.array(
            build_event(first_day, F.lit("admitted")),
            build_event(last_day, end_event_type),
        ),
        F.transform(charted_days, lambda day: build_event(day, F.lit("charted"))),
    )
    daily_counts = (
        stays.select(*UNIT_KEY, F.inline(events))
        .groupBy(*UNIT_KEY, "day")
        .agg(
            F.count_if(F.col("event") == "admitted").alias("admissions"),
            F.count_if(F.col("event") == "discharged").alias("discharges"),
            F.count_if(F.col("event") == "charted").alias("monitored"),
            F.count_if(F.col("event").isin("discharged", "still in")).alias("endings"),
        )
    )

    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("day")
    occupancy = daily_counts.select(
        "*",
        F.sum(F.col("admissions") - F.col("endings"))
        .over(unit_window)
        .alias("overnight"),
        F.lead("day").over(unit_window).alias("next_event"),
    )

    def zero_fill_gap_days(count_column: str) -> Column:
        return F.when(F.col("shown") == F.col("day"), F.col(count_column)).otherwise(0)

    fill_end = F.when(F.col("overnight") > 0, F.col("next_event") - 1).otherwise(
        F.col("day")
    )
    return occupancy.withColumn("shown", F.explode(F.sequence("day", fill_end))).select(
        *UNIT_KEY,
        F.date_from_unix_date(F.col("shown").cast("int")).alias("day"),
        (F.col("overnight") + zero_fill_gap_days("endings")).alias("present"),
        *(
            zero_fill_gap_days(name).alias(name)
            for name in ("admissions", "discharges", "monitored")
        ),
    )


def link_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document to a person by linking shared record numbers."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return link_records(patients)


def link_records(patients: DataFrame) -> DataFrame:
    """Return each document's ``person_id`` and ``visit_no``, with that person's document count.

    Documents are linked transitively by a shared network record number, or by a shared record
    number within one hospital. The ``person_id`` is the lowest ``_id`` in the connected component.
    """
    components = connected_components(_build_link_edges(patients))
    visits = patients.join(
        components.withColumnRenamed("node", "_id"), "_id", "left"
    ).select("_id", F.coalesce("root", "_id").alias("person_id"), "ICUAdmitDate")
    visit_order = [F.asc_nulls_last("ICUAdmitDate"), "_id"]
    ranked = apply_with_skew_handling(
        materialize(visits),
        ["person_id"],
        lambda df, windows: windows.with_running_total(df, visit_order),
    )
    return ranked.select(
        "_id",
        "person_id",
        F.col("total").alias("documents"),
        F.col("running").alias("visit_no"),
    )


def _build_link_edges(patients: DataFrame) -> DataFrame:
    """Link each document to the lowest ``_id`` with its record number: n - 1 edges, not n^2."""
    network_key = F.lit(""), F.nullif("CPMRN", F.lit(PLACEHOLDER_CPMRN))
    hospital_key = F.nullif("hospitalName", F.lit("")), F.col("MRN")
    record_numbers = patients.select(
        "_id", F.stack(F.lit(2), *network_key, *hospital_key).alias("issuer", "number")
    ).filter(F.col("issuer").isNotNull() & (F.col("number") != ""))
    shared_numbers = (
        record_numbers.groupBy("issuer", "number")
        .agg(F.min("_id").alias("root"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    linked = join_lookup(record_numbers, shared_numbers, ["issuer", "number"], "inner")
    return linked.filter(F.col("_id") != F.col("root")).select(
        F.col("_id").alias("node"), "root"
    )


def experiment_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Flag a reproducible 20% random sample of each hospital's admitted patients."""
    patients = spark.read.schema(PATIENT_SCHEMA).parquet(f"{data_dir}/patients.parquet")
    return stratified_sample(patients, seed=seed)


def stratified_sample(patients: DataFrame, one_in: int = 5, seed: int = 1) -> DataFrame:
    """Flag exactly ``ceil(n / one_in)`` of each hospital's ``n`` admitted patients.

    Patients are ranked by a hash of the seed and their id, so the sample is uniform and does not
    depend on the order or partitioning of the rows.
    """
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), "_id")
    hashed = admitted(patients).select("_id", "hospitalName", sample_hash.alias("draw"))
    ranked = SlicedWindows(["hospitalName"]).with_running_total(
        hashed, ["draw", "_id"], slice_by=F.shiftright("draw", 64 - _SLICE_BITS)
    )
    quota = F.ceil(F.col("total") / one_in)
    return ranked.select(
        "_id",
        "hospitalName",
        F.col("total").alias("stratum_size"),
        quota.alias("quota"),
        (F.col("running") <= quota).alias("chosen"),
    )
