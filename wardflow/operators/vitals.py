"""Extract verified heart and respiratory rates from the ``vitals`` array of patient documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.patients import admitted
from wardflow.schemas import BED_KEY, HISTORY_FLAGS


def stay_key_columns() -> list[Column]:
    """Return a document's stay key columns, aliased to match the history schema."""
    return [F.col("CPMRN").alias("cpmrn"), F.col("encounters").alias("encounter")]


def is_reading(entry: Column) -> Column:
    """Check that an entry is verified and has an HR or RR. Zero is valid; no range is checked."""
    return entry["isVerified"] & (
        entry["daysHR"].isNotNull() | entry["daysRR"].isNotNull()
    )


def explode_vitals(patients: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-null vitals entry, with its stay, bed and ``passthrough_cols``."""
    entries = patients.withColumn("entry", F.explode("vitals")).filter(
        F.col("entry").isNotNull()
    )
    return entries.select(
        *passthrough_cols,
        *stay_key_columns(),
        *BED_KEY,
        F.col("entry.daysHR").alias("HR"),
        F.col("entry.daysRR").alias("RR"),
        F.col("entry.timestamp").alias("vitalTimestamp"),
        F.col("ICUAdmitDate").alias("admissionTime"),
        "entry.isVerified",
    )


def verified(entries: DataFrame) -> DataFrame:
    """Return the exploded entries that a clinician has verified."""
    return entries.filter(F.col("isVerified"))


def filter_measured_vitals(entries: DataFrame) -> DataFrame:
    """Return the exploded entries that have a heart rate or a respiratory rate."""
    return entries.filter(F.col("HR").isNotNull() | F.col("RR").isNotNull())


def extract_readings(patients: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract readings in the history schema, with both flags set to false. Keeps duplicates."""
    readings = filter_measured_vitals(
        verified(explode_vitals(patients, *passthrough_cols))
    )
    return readings.drop("isVerified").withColumns(
        dict.fromkeys(HISTORY_FLAGS, F.lit(False))
    )


def vitals_snapshot(patients: DataFrame) -> DataFrame:
    """Return the snapshot that a run merges into the history: all readings of admitted patients."""
    return extract_readings(admitted(patients))


def compute_vitals_funnel(patients: DataFrame) -> DataFrame:
    """Count admitted patients' kept and dropped vitals entries per hospital, by drop reason."""

    def count_entries(predicate: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.array_size(F.filter("vitals", predicate)), F.lit(0))

    document_counts = admitted(patients).select(
        "hospitalName",
        count_entries(lambda entry: entry.isNotNull()).alias("charted"),
        count_entries(lambda entry: entry["isVerified"]).alias("verified"),
        count_entries(is_reading).alias("readings"),
        (F.col("CPMRN").isNull() | F.col("encounters").isNull()).alias("is_keyless"),
    )
    reading_count = F.col("readings")
    is_missing_key = F.col("is_keyless")
    return document_counts.groupBy("hospitalName").agg(
        F.count("*").alias("patients"),
        F.sum("charted").alias("entries"),
        F.sum(F.col("charted") - F.col("verified")).alias("unverified"),
        F.sum(F.col("verified") - reading_count).alias("unmeasured"),
        F.sum(F.when(is_missing_key, reading_count).otherwise(0)).alias("keyless"),
        F.sum(F.when(is_missing_key, 0).otherwise(reading_count)).alias("kept"),
        F.count_if((reading_count == 0) | is_missing_key).alias(
            "patients_without_readings"
        ),
    )
