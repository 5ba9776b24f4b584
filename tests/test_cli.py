"""End-to-end tests that run CLI commands in typical workflow order."""

from __future__ import annotations

import json

import pytest

from tests.odd_tables import write_table
from tests.rows import at, entry, patient, reading
from wardflow import cli

# Synthetic patient document.
DOCUMENT = patient("a", diagnoses="pneumonia", vitals=[entry(None)])


@pytest.fixture
def run(spark, capsys, monkeypatch, tmp_path):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and parses the JSON report."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> dict:
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return json.loads(capsys.readouterr().out)

    (tmp_path / "export.jsonl").write_text(json.dumps(DOCUMENT))
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists/beds.csv").write_text(
        "hospital_name,unit_name,bed_no\nNorth,ICU,01\n"
    )
    return run_command


def test_export_to_features_pipeline(run):
    assert (
        run("check-export --export @export.jsonl --output @checked")["rows_written"]
        == 1
    )
    assert (
        run("ingest-export --export @export.jsonl --output @patients")[
            "documents_written"
        ]
        == 1
    )
    assert run("upsert-export --export @export.jsonl --output @patients") == {"kept": 1}
    bed_report = run(
        "bed-features --patients @patients --hospital North --unit ICU --bed 01"
    )
    assert bed_report["found"] and bed_report["isRelevantDiagnose"]
    assert (
        len(run("feature-table --patients @patients --output @features")["folders"])
        == 1
    )
    assert (
        len(run("export-base-table --export @export.jsonl --output @wide")["folders"])
        == 1
    )
    export_command = (
        "export-cohort --list @lists/beds.csv --export @export.jsonl --output @direct"
    )
    assert run(export_command) == {"rows_read": 1, "rows_matched": 1}
    for command in (
        "cohort-features --list @lists/beds.csv --output @study",
        "cohort-base --list @lists/beds.csv --output @base --beds-only",
        "all-cohort-features --lists @lists --output @studies",
        "study-tables --lists @lists --output @own",
    ):
        assert run(f"{command} --patients @patients")["rows_matched"] == 1


def test_history_maintenance_commands(run, tmp_path):
    write_table(tmp_path, "patients", [DOCUMENT | {"diagnoses": None}])
    (tmp_path / "desks").mkdir()
    (tmp_path / "desks/old.csv").write_text("HR,encounter,cpmrn\n70,1,b\n70.0,1,b\n")
    (tmp_path / "desks/new.csv").write_text("cpmrn,encounter,RR,HR\na,1,18,80\n")
    common_args = "--patients @patients.parquet --history @history"
    report = run(
        f"refresh-vitals {common_args} --initial @desks --initial-format mixed-csv"
    )
    assert report == {
        "patients_read": 1,
        "rows_added": 0,
        "rows_quarantined": 0,
        "total_rows": 3,
    }
    assert (
        run(f"enrol-cohort {common_args} --list @lists/beds.csv --at 2024-01-01")[
            "total_rows"
        ]
        == 3
    )
    (tmp_path / "arms.csv").write_text(
        "hospital_name,unit_name,bed_no,study_arm,enrolled_on\n"
    )
    assert run(f"study-outcomes {common_args} --list @arms.csv") == {"arms": []}
    assert run(f"experiment-extract {common_args} --output @extract")["folders"]
    assert run("import-flag-edits --edits @desks --history @history") == {
        "rows_changed": 0
    }
    assert run(f"backfill-history {common_args}") == {"rows_added": 0}
    assert run("compact-history --history @history")["total_rows"] == 2
    assert run("list-edits --history @history")["edits"][3]["kind"] == "compaction"
    assert run("withdraw-edit --history @history --edit 4")["total_rows"] == 3
    assert (
        run("patient-history --history @history --cpmrn b c --output @b")[
            "rows_written"
        ]
        == 2
    )
    as_of_command = (
        "history-as-of --history @history --as-of 2023-12-31 --output @earlier"
    )
    assert run(as_of_command)["rows_written"] == 3
    assert run("compact-history --history @history")["total_rows"] == 2
    assert (
        run("load-vitals --export @export.jsonl --history @history")["rows_added"] == 0
    )
    snapshot_args = "--snapshot @desks/new.csv --snapshot-format csv"
    assert run(f"update-history {snapshot_args} --history @history")["total_rows"] == 2


def test_stream_and_query_commands(run, spark, tmp_path):
    write_table(tmp_path / "rows", "patient_snapshots", [DOCUMENT | {"run_id": 1}])
    snapshot_runs = [{"run_id": 1, "run_at": at(6), "finished": True}]
    write_table(tmp_path / "runs", "snapshot_runs", snapshot_runs)
    report = run(
        "stream-vitals --snapshots @rows --runs @runs --history @history --output @live"
    )
    assert report["runs"]["1"]["rows_added"] == 1
    write_table(
        tmp_path / "data", "vitals_history", [reading("a", 1), reading("a", 20)]
    )
    assert run("stream latest-vitals --source @data --output @latest")["folders"]
    gaps_report = run("query charting_gaps --data @data --output @gaps")
    assert spark.read.parquet(*gaps_report["folders"]).first().gap_hours == 19


def test_timestamped_refresh_is_logged_and_published(run, tmp_path):
    write_table(tmp_path, "patients", [DOCUMENT | {"diagnoses": None}])
    run(
        "refresh-vitals --patients @patients.parquet --history @history --at 2024-01-01"
    )
    assert [edit["kind"] for edit in run("list-edits --history @history")["edits"]] == [
        "refresh"
    ]
    publish_command = "publish-changes --history @history --output @feed"
    assert [run(publish_command)["rows_written"] for _ in range(2)] == [1, 0]
    audit_command = "audit-trail --history @history --output @trail"
    assert [run(audit_command)["steps_examined"] for _ in range(2)] == [1, 0]


def test_refresh_requires_history_argument(run):
    with pytest.raises(SystemExit):
        run("refresh-vitals --patients @patients")
