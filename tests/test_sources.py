"""Test the readers for the patient collection and plain history files. All data is synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.rows import at, entry, make_history_df, patient, make_patients_df, reading
from wardflow import (
    HistoryStore,
    append_bed_patient,
    read_history,
    read_patients,
    update_history,
)
from wardflow.operators.patients import flatten
from wardflow.schemas import (
    HISTORY_SCHEMA,
    RETAINED_FIELDS,
    PATIENT_SCHEMA,
    WHOLE_DOCUMENT_COLUMN,
)
from wardflow.sources.formats import write_table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_read_patients_returns_only_retained_fields(spark, tmp_path, file_format):
    patients_df = make_patients_df(
        spark, patient("a", ICUAdmitDate=at(0.0001), vitals=[entry(1), None])
    )
    source_df = patients_df.withColumns(
        {"severity": F.lit("high"), "syncToken": F.lit("t1")}
    )
    write_table(source_df, f"{tmp_path}/patients", file_format)
    result_df = read_patients(spark, f"{tmp_path}/patients", file_format)
    assert set(result_df.columns) <= set(RETAINED_FIELDS)
    assert_rows(
        result_df.select(*PATIENT_SCHEMA.names, "severity"), source_df.drop("syncToken")
    )


def test_typed_patients_round_trip_through_json(spark, tmp_path):
    patients_df = make_patients_df(
        spark, patient("a", ICUAdmitDate=at(0.0001), vitals=[entry(1)])
    )
    source_df = patients_df.withColumns(
        {"severity": F.lit("high"), "syncToken": F.lit("t1")}
    )
    write_table(source_df, f"{tmp_path}/patients", "json")
    result_df = read_patients(spark, f"{tmp_path}/patients", "json")
    assert "syncToken" not in result_df.columns
    expected_df = flatten(source_df.drop("syncToken"))
    assert_rows(
        flatten(result_df.select(*PATIENT_SCHEMA.names, "severity")), expected_df
    )


def test_read_patients_preserves_undeclared_nested_fields(spark, tmp_path):
    vitals_expr = "array(named_struct('verifiedBy', 'n1', 'daysHR', 80D))"
    spark.sql(f"SELECT 'a' AS _id, {vitals_expr} AS vitals").write.parquet(
        f"{tmp_path}/patients"
    )
    result_df = read_patients(spark, f"{tmp_path}/patients").selectExpr(
        "inline(vitals)"
    )
    assert_rows(result_df, [(None, None, 80.0, None, "n1")])


def test_schemaless_source_returns_all_retained_fields(spark, tmp_path):
    (tmp_path / "patients.json").write_text(
        json.dumps({"_id": "a", "address": {"town": "Ys"}})
    )
    result_df = read_patients(spark, f"{tmp_path}/patients.json", "json")
    assert (
        set(result_df.columns) == {*RETAINED_FIELDS, WHOLE_DOCUMENT_COLUMN}
        and len(RETAINED_FIELDS) == 70
    )
    assert json.loads(result_df.first().address) == {"town": "Ys"}


def test_append_bed_patient_adds_matching_patient_to_base_table(spark):
    patients_df = make_patients_df(
        spark, patient("a", age={"year": 40}), patient("b", bedNo="2")
    )
    base_df = spark.sql("SELECT 'a' AS _id, 'seen' AS remark")
    first_result = append_bed_patient(base_df, patients_df, "North", "ICU", "01")
    second_result = append_bed_patient(
        first_result.base, patients_df, "North", "ICU", "1"
    )
    assert (first_result.found, second_result.found) == (True, False)
    combined_df = second_result.base.select("_id", "remark", "`age.year`")
    assert_rows(combined_df, [("a", "seen", None), ("a", None, 40)])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_plain_history_migration_preserves_extra_columns(spark, tmp_path, file_format):
    legacy_df = make_history_df(spark, reading("007", 1)).selectExpr(
        "'seen' AS `desk.note`", "RR", "HR", "vitalTimestamp", "encounter", "cpmrn"
    )
    write_table(legacy_df, f"{tmp_path}/old", file_format)
    initial_df = read_history(spark, f"{tmp_path}/old", file_format)
    store = HistoryStore(spark, f"{tmp_path}/new", file_format, initial_df)
    for _ in range(2):
        update_history(
            make_history_df(spark, reading("007", 1), reading("007", 2)), store
        )
    assert store.read().columns == [*HISTORY_SCHEMA.names, "desk.note"]
    assert_rows(
        store.read().select("cpmrn", "HR", "isDischarged", "`desk.note`"),
        [("007", 80.0, False, "seen"), ("007", 80.0, False, None)],
    )
