"""Run one job and print its report as JSON."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.catalog import named_queries
from wardflow.jobs import audit, change_feed, cohorts, edits, exports, studies, vitals
from wardflow.jobs.flags import write_feature_table
from wardflow.jobs.patients import look_up_bed
from wardflow.schemas import EXPORT_LINE_SCHEMA, HISTORY_SCHEMA
from wardflow.session import build_session
from wardflow.sources import readers
from wardflow.sources.csv_files import extract_explicit_flags, read_csv_collection
from wardflow.sources.csv_scan import read_csv_folder
from wardflow.sources.formats import cast_to_schema, write_table
from wardflow.sources.history_store import HistoryStore
from wardflow.sources.lines import read_numbered_lines
from wardflow.sources.stored import StoredTable
from wardflow.streaming import current, snapshots
from wardflow.streaming.batches import stream_table
from wardflow.streaming.snapshots import SnapshotFeed

Report = dict[str, Any]
Command = Callable[[SparkSession, Namespace], Report]

MIXED_CSV = "mixed-csv"

_ROW_STREAMS = {
    "current-flags": (EXPORT_LINE_SCHEMA, current.keep_current_flags),
    "flag-periods": (EXPORT_LINE_SCHEMA, current.keep_flag_periods),
    "latest-vitals": (HISTORY_SCHEMA, current.keep_latest_vitals),
    "unit-windows": (HISTORY_SCHEMA, current.keep_unit_windows),
}

# Reusable option groups for the subcommands.
_OPTIONS: dict[str, dict[str, dict[str, Any]]] = {
    "patients": {
        "--patients": {"required": True, "help": "the typed patient collection"},
        "--patients-format": {"default": "parquet"},
    },
    "export": {
        "--export": {"required": True, "help": "a raw export of the collection"},
        "--export-format": {"default": readers.JSON_LINES},
    },
    "files": {
        "--export": {"required": True, "help": "a raw export, as JSON-lines files"}
    },
    "history": {
        "--history": {"required": True, "help": "the stored vitals history"},
        "--history-format": {"choices": ("parquet", "csv"), "default": "parquet"},
    },
    "initial": {
        "--initial": {"help": "a plain table of readings to start a new history from"},
        "--initial-format": {
            "default": "parquet",
            "help": f"{MIXED_CSV} for differing layouts",
        },
    },
    "snapshot": {
        "--snapshot": {
            "required": True,
            "help": "every reading of the admitted patients",
        },
        "--snapshot-format": {"default": "parquet"},
    },
    "list": {
        "--list": {
            "required": True,
            "help": "a list with hospital_name, unit_name and bed_no",
        },
        "--list-format": {"default": "csv"},
    },
    "lists": {
        "--lists": {"required": True, "help": "a folder of bed lists as CSV files"}
    },
    "edits": {
        "--edits": {
            "required": True,
            "help": "a folder of edited histories as CSV files",
        }
    },
    "at": {
        "--at": {
            "type": datetime.fromisoformat,
            "help": "when this takes effect among the runs and edits; by default after them all",
        }
    },
    "as-of": {
        "--as-of": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "a UTC time",
        }
    },
    "edit": {
        "--edit": {"required": True, "type": int, "help": "a number from list-edits"}
    },
    "patient": {
        "--cpmrn": {"required": True, "nargs": "+", "help": "network record numbers"}
    },
    "beds-only": {
        "--beds-only": {"action": "store_true", "help": "leave out the list's columns"}
    },
    "bed": {name: {"required": True} for name in ("--hospital", "--unit", "--bed")},
    "output": {"--output": {"required": True, "help": "where to store the result"}},
    "feed": {
        "--snapshots": {
            "required": True,
            "help": "the folder in which snapshot rows arrive",
        },
        "--runs": {"required": True, "help": "the ledger of fetches"},
    },
    "stream": {
        "table": {"choices": _ROW_STREAMS},
        "--source": {
            "required": True,
            "help": "the folder in which Parquet files arrive",
        },
    },
    "every": {"--every": {"help": 'keep running at this interval, such as "6 hours"'}},
    "query": {
        "name": {"choices": named_queries(), "metavar": "NAME", "help": "%(choices)s"},
        "--data": {
            "required": True,
            "help": "a folder of tables named <table>.parquet",
        },
        "--output-format": {"default": "parquet"},
    },
}


def _initial(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if not args.initial:
        return None
    if args.initial_format == MIXED_CSV:
        return cast_to_schema(read_csv_folder(spark, args.initial), HISTORY_SCHEMA)
    return readers.read_history(spark, args.initial, args.initial_format)


def _open_history_store(spark: SparkSession, args: Namespace) -> HistoryStore:
    return HistoryStore(spark, args.history, args.history_format, _initial(spark, args))


def refresh_vitals(spark: SparkSession, args: Namespace) -> Report:
    """Merge the admitted patients' verified readings into the history."""
    report = vitals.refresh_vitals(
        spark,
        args.patients,
        args.history,
        patients_format=args.patients_format,
        history_format=args.history_format,
        initial=_initial(spark, args),
        at=args.at,
    )
    return asdict(report)


def load_vitals(spark: SparkSession, args: Namespace) -> Report:
    """Create or refresh the history directly from a raw export."""
    formats = {
        "export_format": args.export_format,
        "history_format": args.history_format,
    }
    return asdict(
        vitals.load_vitals_from_export(spark, args.export, args.history, **formats)
    )


def update_history(spark: SparkSession, args: Namespace) -> Report:
    """Merge a precomputed vitals snapshot into the history."""
    snapshot_df = readers.read_history(spark, args.snapshot, args.snapshot_format)
    return asdict(
        vitals.update_history(snapshot_df, _open_history_store(spark, args), args.at)
    )


def stream_vitals(spark: SparkSession, args: Namespace) -> Report:
    """Merge new snapshots and update the run log, stay events and first-seen readings."""
    feed = SnapshotFeed(spark, args.snapshots, args.runs, f"{args.output}/landing")
    applied_runs = {}

    def apply_new_runs() -> None:
        table_names = ("run_log", "stay_events", "sightings")
        run_log, events, first_seen = (
            StoredTable(spark, f"{args.output}/{name}") for name in table_names
        )
        applied_runs.update(
            snapshots.merge_snapshots(feed, _open_history_store(spark, args), run_log)
        )
        snapshots.record_stay_events(feed, events)
        snapshots.record_first_seen_readings(feed, first_seen)

    if args.every:
        feed.follow(apply_new_runs, args.every).awaitTermination()
    else:
        apply_new_runs()
    return {"runs": {run_id: asdict(change) for run_id, change in applied_runs.items()}}


def stream(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally update a table from a stream of export lines or readings."""
    schema, start_query = _ROW_STREAMS[args.table]
    start_query(
        stream_table(spark, args.source, schema), args.output, args.every
    ).awaitTermination()
    return {"folders": StoredTable(spark, args.output).paths()}


def enrol_cohort(spark: SparkSession, args: Namespace) -> Report:
    """Enrol the current occupants of the listed beds in the experiment."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    cohort_df = readers.read_cohort(spark, args.list, args.list_format)
    return asdict(
        vitals.enrol_listed_beds(
            patients_df, cohort_df, _open_history_store(spark, args), args.at
        )
    )


def import_flag_edits(spark: SparkSession, args: Namespace) -> Report:
    """Import experiment flags from edited CSV copies into the history."""
    flags_df = extract_explicit_flags(read_csv_folder(spark, args.edits))
    edited_df = vitals.import_flags(flags_df, _open_history_store(spark, args), args.at)
    return {"rows_changed": edited_df.filter(F.col("changed")).count()}


def compact_history(spark: SparkSession, args: Namespace) -> Report:
    """Compact the history by deduplicating readings."""
    return asdict(vitals.compact_store(_open_history_store(spark, args)))


def backfill_history(spark: SparkSession, args: Namespace) -> Report:
    """Backfill readings that runs missed at the end of each stay."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    backfilled_df = vitals.backfill_store(patients_df, _open_history_store(spark, args))
    return {"rows_added": backfilled_df.count()}


def list_edits(spark: SparkSession, args: Namespace) -> Report:
    """List the history's logged edits and refreshes with their status."""
    return {
        "edits": [
            asdict(edit) for edit in edits.list_edits(_open_history_store(spark, args))
        ]
    }


def withdraw_edit(spark: SparkSession, args: Namespace) -> Report:
    """Revert one edit, preserving all subsequent runs and edits."""
    return asdict(edits.withdraw_edit(_open_history_store(spark, args), args.edit))


def history_as_of(spark: SparkSession, args: Namespace) -> Report:
    """Write the history as of a given timestamp."""
    return _write_and_report(
        _open_history_store(spark, args).read_as_of(args.as_of), args.output
    )


def publish_changes(spark: SparkSession, args: Namespace) -> Report:
    """Publish history rows inserted or deleted since the last change feed entry."""
    feed = StoredTable(spark, args.output)
    rows_written = change_feed.publish_changes(_open_history_store(spark, args), feed)
    return {"rows_written": rows_written, "folders": feed.paths()}


def audit_trail(spark: SparkSession, args: Namespace) -> Report:
    """Update the audit trail with the per-stay changes from each run and edit."""
    audit_table = StoredTable(spark, args.output)
    steps_examined = audit.record_audit_trail(
        _open_history_store(spark, args), audit_table
    )
    return {"steps_examined": steps_examined, "folders": audit_table.paths()}


def patient_history(spark: SparkSession, args: Namespace) -> Report:
    """Write all stored readings for the given patients, using partition pruning by month."""
    patient_ids_df = spark.range(1).select(F.explode(F.lit(args.cpmrn)).alias("cpmrn"))
    return _write_and_report(
        _open_history_store(spark, args).read_stays(patient_ids_df), args.output
    )


def _write_and_report(df: DataFrame, location: str) -> Report:
    table = StoredTable(df.sparkSession, location)
    return {"rows_written": table.replace(df), "folders": table.paths()}


def experiment_extract(spark: SparkSession, args: Namespace) -> Report:
    """Write the experiment's readings with their patients' distress flags."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    history_df = _open_history_store(spark, args).read()
    return {
        "folders": vitals.write_experiment_extract(
            history_df, patients_df, args.output
        ).paths()
    }


def cohort_features(spark: SparkSession, args: Namespace) -> Report:
    """Write a bed list's base table and feature table."""
    formats = {"list_format": args.list_format, "patients_format": args.patients_format}
    result = cohorts.run_cohort_features(
        spark, args.list, args.patients, args.output, **formats
    )
    return {"rows_read": result.rows_read, "rows_matched": result.rows_matched}


def export_cohort(spark: SparkSession, args: Namespace) -> Report:
    """Ingest an export and write a bed list's tables, including all retained fields."""
    formats = {"list_format": args.list_format, "export_format": args.export_format}
    result = cohorts.run_cohort_from_export(
        spark, args.list, args.export, args.output, **formats
    )
    return {"rows_read": result.rows_read, "rows_matched": result.rows_matched}


def cohort_base(spark: SparkSession, args: Namespace) -> Report:
    """Write a bed list's base table."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    cohort_df = readers.read_cohort(spark, args.list, args.list_format)
    result = cohorts.write_cohort_base(
        patients_df, cohort_df, args.output, not args.beds_only
    )
    return {"rows_read": result.rows_read, "rows_matched": result.rows_matched}


def all_cohort_features(spark: SparkSession, args: Namespace) -> Report:
    """Write a feature table for every bed list in a folder."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    files = read_csv_collection(spark, args.lists)
    features_df = cohorts.write_features_per_list(patients_df, files, args.output)
    return {"rows_matched": features_df.count()}


def study_tables(spark: SparkSession, args: Namespace) -> Report:
    """Write base and feature tables for each bed list in a folder, including the list's columns."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    studies.write_study_tables(
        patients_df, read_csv_collection(spark, args.lists), args.output
    )
    report_df = StoredTable(spark, f"{args.output}/report").read()
    totals_df = report_df.agg(
        F.count("*").alias("lists_read"),
        F.count_if(F.col("missing_columns") != "[]").alias("lists_refused"),
        F.sum("records_read").alias("rows_read"),
        F.sum("records_matched").alias("rows_matched"),
    )
    return totals_df.fillna(0).first().asDict()


def study_outcomes(spark: SparkSession, args: Namespace) -> Report:
    """Compare each study arm's rates before and after enrolment."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    cohort_df = readers.read_cohort(spark, args.list, args.list_format)
    participants_df = studies.participants(patients_df, cohort_df)
    outcomes_df = studies.compute_arm_outcomes(
        studies.compute_participant_means(
            participants_df, _open_history_store(spark, args).read()
        )
    )
    return {
        "arms": [
            row.asDict()
            for row in outcomes_df.orderBy("study_arm", "measure").collect()
        ]
    }


def feature_table(spark: SparkSession, args: Namespace) -> Report:
    """Write the feature table for the full patient collection."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    write_feature_table(patients_df, args.output)
    return {"folders": StoredTable(spark, args.output).paths()}


def bed_features(spark: SparkSession, args: Namespace) -> Report:
    """Show the notes and flags for the patient in a given bed."""
    patients_df = readers.read_patients(spark, args.patients, args.patients_format)
    result = look_up_bed(patients_df, args.hospital, args.unit, args.bed)
    return {
        "found": result.found,
        **(result.features.first().asDict() if result.found else {}),
    }


def check_export(spark: SparkSession, args: Namespace) -> Report:
    """Write a report of each export file's valid line count and first malformed line."""
    return _write_and_report(
        exports.build_file_report(read_numbered_lines(spark, args.export)), args.output
    )


def ingest_export(spark: SparkSession, args: Namespace) -> Report:
    """Overwrite a stored patient table with the documents from an export."""
    lines_df = readers.read_export(spark, args.export, args.export_format)
    return asdict(exports.ingest_export(lines_df, StoredTable(spark, args.output)))


def upsert_export(spark: SparkSession, args: Namespace) -> Report:
    """Upsert the documents from an export into a stored patient table."""
    lines_df = readers.read_export(spark, args.export, args.export_format)
    upserted_df = exports.upsert_export(lines_df, StoredTable(spark, args.output))
    return dict(upserted_df.groupBy("action").count().collect())


def export_base_table(spark: SparkSession, args: Namespace) -> Report:
    """Write a wide base table with one column per retained field present in the export."""
    lines_df = readers.read_export(spark, args.export, args.export_format)
    exports.write_wide_base_table(lines_df, args.output)
    return {"folders": StoredTable(spark, args.output).paths()}


def query(spark: SparkSession, args: Namespace) -> Report:
    """Run a built-in query over a folder of tables and write its result to a new folder."""
    write_table(
        named_queries()[args.name](spark, args.data), args.output, args.output_format
    )
    return {"folders": [args.output]}


# Option groups per command. Each function's name and docstring supply the command name and help.
_COMMANDS: dict[Command, Sequence[str]] = {
    refresh_vitals: ("patients", "history", "initial", "at"),
    load_vitals: ("export", "history"),
    update_history: ("snapshot", "history", "initial", "at"),
    stream_vitals: ("feed", "history", "initial", "output", "every"),
    stream: ("stream", "output", "every"),
    enrol_cohort: ("patients", "list", "history", "initial", "at"),
    import_flag_edits: ("edits", "history", "initial", "at"),
    compact_history: ("history", "initial"),
    backfill_history: ("patients", "history", "initial"),
    list_edits: ("history", "initial"),
    withdraw_edit: ("history", "initial", "edit"),
    history_as_of: ("history", "initial", "as-of", "output"),
    publish_changes: ("history", "initial", "output"),
    audit_trail: ("history", "initial", "output"),
    patient_history: ("history", "initial", "patient", "output"),
    experiment_extract: ("patients", "history", "initial", "output"),
    cohort_features: ("list", "patients", "output"),
    export_cohort: ("list", "export", "output"),
    cohort_base: ("list", "patients", "output", "beds-only"),
    all_cohort_features: ("lists", "patients", "output"),
    study_tables: ("lists", "patients", "output"),
    study_outcomes: ("list", "patients", "history", "initial"),
    feature_table: ("patients", "output"),
    bed_features: ("patients", "bed"),
    check_export: ("files", "output"),
    ingest_export: ("export", "output"),
    upsert_export: ("export", "output"),
    export_base_table: ("export", "output"),
    query: ("query", "output"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, option_groups in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for group in option_groups:
            for option, kwargs in _OPTIONS[group].items():
                subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("wardflow").setLevel(logging.INFO)
    print(json.dumps(args.run(build_session(), args)))
