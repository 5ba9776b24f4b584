"""Build respiratory-distress features and a vitals history from intensive-care records on Spark.

Operators take and return DataFrames; jobs take storage locations and return a report::

    patients = read_patients(spark, "warehouse/patients")
    features = distress_features(admitted(patients))
    report = refresh_vitals(spark, "warehouse/patients", "warehouse/vitals_history")
"""

from wardflow.functions.keywords import KeywordRule
from wardflow.functions.labs import LabRule, Limit, PresenceRule
from wardflow.jobs.audit import record_audit_trail
from wardflow.jobs.change_feed import publish_changes
from wardflow.jobs.cohorts import run_cohort_features, run_cohort_from_export
from wardflow.jobs.edits import list_edits, withdraw_edit
from wardflow.jobs.exports import ingest_export
from wardflow.jobs.patients import append_bed_patient
from wardflow.jobs.studies import read_study_table, write_study_tables
from wardflow.jobs.vitals import (
    enrol_listed_beds,
    import_flags,
    load_vitals_from_export,
    refresh_vitals,
    update_history,
)
from wardflow.operators.cohorts import cohort_base_table
from wardflow.operators.distress import (
    distress_features,
    with_distress_flags,
    with_rules,
)
from wardflow.operators.history import merge_vitals
from wardflow.operators.patients import (
    admitted,
    append_patients,
    base_table,
    patient_in_bed,
    with_note_values,
)
from wardflow.operators.vitals import vitals_snapshot
from wardflow.session import build_session
from wardflow.sources.csv_scan import read_csv
from wardflow.sources.history_store import HistoryStore
from wardflow.sources.readers import (
    read_cohort,
    read_export,
    read_history,
    read_patients,
)
from wardflow.sources.stored import StoredTable, export_csv

__all__ = [
    "HistoryStore",
    "KeywordRule",
    "LabRule",
    "Limit",
    "PresenceRule",
    "StoredTable",
    "admitted",
    "append_bed_patient",
    "append_patients",
    "base_table",
    "build_session",
    "cohort_base_table",
    "distress_features",
    "enrol_listed_beds",
    "export_csv",
    "import_flags",
    "ingest_export",
    "list_edits",
    "load_vitals_from_export",
    "merge_vitals",
    "patient_in_bed",
    "publish_changes",
    "read_cohort",
    "read_csv",
    "read_export",
    "read_history",
    "read_patients",
    "read_study_table",
    "record_audit_trail",
    "refresh_vitals",
    "run_cohort_features",
    "run_cohort_from_export",
    "update_history",
    "vitals_snapshot",
    "with_distress_flags",
    "with_note_values",
    "with_rules",
    "withdraw_edit",
    "write_study_tables",
]
