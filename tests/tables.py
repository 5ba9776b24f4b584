"""Helpers for loading test tables, stored as ``<table>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.session import DUPLICATE_KEYS_SETTING, work_folder
from wardflow.sources import readers
from wardflow.sources.history_store import HistoryStore

SCHEMAS = {
    "patients": schemas.PATIENT_SCHEMA,
    "patient_export": schemas.EXPORT_LINE_SCHEMA,
    "patient_snapshots": schemas.PATIENT_SNAPSHOT_SCHEMA,
    "snapshot_runs": schemas.SNAPSHOT_RUN_SCHEMA,
    "vitals_history": schemas.HISTORY_SCHEMA,
    "history_files": schemas.CSV_FILE_SCHEMA,
    "cohort_files": schemas.CSV_FILE_SCHEMA,
    "case_reviews": schemas.CASE_REVIEW_SCHEMA,
    "chart_reviews": schemas.CASE_REVIEW_SCHEMA,
    "keyword_rules": schemas.KEYWORD_RULE_SCHEMA,
    "lab_rules": schemas.LAB_RULE_SCHEMA,
}


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return readers.read_table(spark, path(data_dir, table), SCHEMAS[table])


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "patients")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "vitals_history")


def export_path(spark: SparkSession, data_dir: str) -> str:
    """Return the export path and allow duplicate JSON keys if the session config is unset."""
    if spark.conf.get(DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(DUPLICATE_KEYS_SETTING, "true")
    return path(data_dir, "patient_export")


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_export(spark, export_path(spark, data_dir), "parquet")


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_cohort(spark, path(data_dir, "cohort_list"), "parquet")


def create_history_store(spark: SparkSession, data_dir: str) -> HistoryStore:
    """Create a writable history store seeded with the vitals history in ``data_dir``."""
    return HistoryStore(
        spark, work_folder(spark, "history"), initial=history(spark, data_dir)
    )
