"""Tests for the input and output files of the cohort and feature jobs."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_rows
from tests.odd_tables import write_table
from tests.rows import at, entry, make_df, patient, make_patients_df
from wardflow import StoredTable, cohort_base_table, read_cohort, run_cohort_features
from wardflow.jobs.cohorts import (
    validate_bed_lists,
    read_list_features,
    write_cohort_base,
    write_features_per_list,
)
from wardflow.jobs.flags import write_feature_table
from wardflow.jobs.patients import export_base, look_up_bed
from wardflow.operators.distress import FEATURE_COLUMNS
from wardflow.schemas import CSV_FILE_SCHEMA, COHORT_BED_KEY

PATIENTS = [
    patient(
        "present",
        name=" Ada ",
        ICUAdmitDate=at(0),
        chronic=['a "b"', None],
        vitals=[entry(1)],
    ),
    patient("former", isCurrentlyAdmitted=False, ICUAdmitDate=at(5)),
    patient("other", bedNo="1"),
]
BED_LIST = (
    "\ufeffhospital_name,unit_name,bed_no,name,dose.mg,SEX\r\n"
    'North,ICU,01,Bo," 1, ""or""\n2",x\r\n'
    "North,ICU,01,Cy,,\r\n"
    "North,ICU,99,Di,,\r\n"
)


def written(spark, table_path) -> list[dict]:
    folders = StoredTable(spark, str(table_path)).paths()
    files = [file for folder in folders for file in Path(folder).glob("*.csv")]
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    write_table(tmp_path, "patients", PATIENTS)
    (tmp_path / "beds.csv").write_bytes(BED_LIST.encode())
    return f"{tmp_path}/beds.csv", f"{tmp_path}/patients.parquet"


def test_writes_base_and_feature_tables_as_standard_csv(spark, inputs, tmp_path):
    for _ in range(2):
        result = run_cohort_features(spark, *inputs, f"{tmp_path}/out")
    assert (result.rows_read, result.rows_matched) == (3, 2)

    base_rows = {row["name_csv"]: row for row in written(spark, tmp_path / "out/base")}
    assert sorted(base_rows) == ["Bo", "Cy"] and not set(COHORT_BED_KEY) & set(
        base_rows["Bo"]
    )
    columns = (
        "_id",
        "name",
        "bedNo",
        "ICUAdmitDate",
        "dose.mg",
        "SEX_csv",
        "notesSummary",
    )
    expected = (
        "present",
        " Ada ",
        "01",
        "2024-01-01T00:00:00.000000Z",
        ' 1, "or"\n2',
        "x",
        "[]",
    )
    assert tuple(map(base_rows["Bo"].get, columns)) == expected
    assert json.loads(base_rows["Bo"]["chronic"]) == ['a "b"', None]
    assert (
        json.loads(base_rows["Bo"]["vitals"])[0]["timestamp"]
        == "2024-01-01T01:00:00.000000Z"
    )

    feature_rows = written(spark, tmp_path / "out/features")
    header = (*FEATURE_COLUMNS, *COHORT_BED_KEY, "dose.mg", "SEX")
    assert [tuple(row) for row in feature_rows] == [header] * 2
    assert {(row["name"], row["bed_no"], row["SEX"]) for row in feature_rows} == {
        (" Ada ", "01", "x"),
        (" Ada ", "01", ""),
    }


def test_base_table_without_list_columns_deduplicates_beds(spark, inputs, tmp_path):
    patients_df = make_patients_df(spark, *PATIENTS)
    cohort_df = read_cohort(spark, inputs[0])
    result = write_cohort_base(
        patients_df, cohort_df, f"{tmp_path}/out", list_columns=False
    )
    assert result.rows_matched == 2
    assert [row["_id"] for row in written(spark, tmp_path / "out")] == ["present"]
    assert_rows(
        result.base, cohort_base_table(patients_df, cohort_df, list_columns=False)
    )


def test_empty_results_write_nothing(spark, inputs, tmp_path):
    Path(inputs[0]).write_text("hospital_name,unit_name,bed_no\nnorth,ICU,01\n")
    assert run_cohort_features(spark, *inputs, f"{tmp_path}/out").rows_matched == 0
    assert (
        len(write_feature_table(make_patients_df(spark), f"{tmp_path}/out").columns)
        == 46
    )
    assert not (tmp_path / "out").exists()


def test_empty_base_table_is_not_exported(spark, empty_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "wardflow.jobs.patients.work_folder", lambda *_: f"{tmp_path}/out"
    )
    assert export_base(spark, empty_dir).isEmpty() and not (tmp_path / "out").exists()


def test_missing_bed_list_or_required_column_raises(spark, inputs, tmp_path):
    with pytest.raises(AnalysisException):
        run_cohort_features(
            spark, f"{tmp_path}/absent.csv", inputs[1], f"{tmp_path}/out"
        )
    Path(inputs[0]).write_text("hospital_name,unit_name,Bed_No\nNorth,ICU,01\n")
    with pytest.raises(ValueError, match="bed_no"):
        run_cohort_features(spark, *inputs, f"{tmp_path}/out")


def test_each_bed_list_is_reported_and_written_separately(spark, tmp_path):
    long_path = "a long/path=" * 90
    csv_by_path = {
        "one": BED_LIST,
        long_path: "bed_no,unit_name,hospital_name\n1,ICU,North",
        "bad": "bed_no\n1",
    }
    files_df = make_df(
        spark,
        CSV_FILE_SCHEMA,
        [dict(zip(CSV_FILE_SCHEMA.names, file)) for file in csv_by_path.items()],
    )
    write_features_per_list(make_patients_df(spark, *PATIENTS), files_df, str(tmp_path))
    missing_columns = '["hospital_name","unit_name"]'
    assert_rows(
        StoredTable(spark, f"{tmp_path}/report").read(),
        [("one", "[]", 3, 2), (long_path, "[]", 1, 1), ("bad", missing_columns, 0, 0)],
    )
    feature_table = StoredTable(spark, f"{tmp_path}/features")
    long_path_df = read_list_features(spark, str(tmp_path), long_path)
    assert_rows(long_path_df.select("_id", "record_no"), [("other", 1)])
    first_list_df = read_list_features(spark, str(tmp_path), "one")
    assert first_list_df.columns == [
        *FEATURE_COLUMNS,
        "record_no",
        *COHORT_BED_KEY,
        "dose.mg",
        "SEX",
    ]
    assert_rows(
        first_list_df.select("`dose.mg`", "SEX"), [(' 1, "or"\n2', "x"), (None, None)]
    )
    assert_rows(
        feature_table.read().groupBy("file_path").count(), [("one", 2), (long_path, 1)]
    )

    assert validate_bed_lists(files_df, f"{tmp_path}/refused").count() == 4
    assert_rows(written(spark, tmp_path / "refused"), [("bad", missing_columns)])


def test_bed_lookup_uses_exact_string_match(spark):
    patients_df = make_patients_df(spark, *PATIENTS)
    assert (
        look_up_bed(patients_df, "North", "ICU", "01").features.first()._id == "present"
    )
    assert look_up_bed(patients_df, "North", "ICU", 1).features.first()._id == "other"
    unmatched = look_up_bed(patients_df, "North' OR true --", "ICU", "01")
    assert not unmatched.found and len(unmatched.features.columns) == 12
