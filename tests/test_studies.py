"""Test per-study tables, study outcomes and keyword proposals. All data is synthetic."""

from __future__ import annotations

import csv
import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import assert_rows, table_rows
from tests.faults import plans_of_writes
from tests.plain import extract_notes, extract_orders
from tests.rows import (
    at,
    entry,
    make_df,
    make_history_df,
    patient,
    make_patients_df,
    reading,
)
from wardflow import StoredTable, base_table, read_study_table, write_study_tables
from wardflow.jobs import studies
from wardflow.jobs.patients import PLACEHOLDER_CPMRN
from wardflow.jobs.proposals import keyword_suggestions, propose_keywords
from wardflow.operators.distress import FEATURE_COLUMNS, KEYWORD_RULES
from wardflow.schemas import CSV_FILE_SCHEMA, COHORT_BED_KEY

WARD_PATIENTS = [
    patient(
        "a",
        name=' "Ada",\nB ',
        chronic=["Heart disease"],
        vitals=[entry(1)],
        age={"year": 7},
    ),
    patient("b", name="", bedNo="2"),
]
BED_LIST_FILES = {
    "odd/a=b.csv": (
        '\ufeffname,hospital_name,,unit_name,bed_no,dose,dose,Dose,name_csv,age.year,"x,\ny"\r\n'
        'Bo,North,unnamed,ICU,01," 1, ""or""\n2",2,3,4,5,6\r\n'
        "Cy,North,,ICU,99\r\n"
        "Di,North,,ICU,2\r\n"
    ),
    "long": "bed_no,unit_name,hospital_name,n"
    + "".join(f"\n01,ICU,North,{n}" for n in range(90)),
    "unmatched": "bed_no,unit_name,hospital_name\n7,ICU,North",
    "refused": "bed_no\n01",
}


def read_csv_parts(folder: str) -> list[list[list[str]]]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        list(csv.reader(path.read_bytes().decode().splitlines(True)))
        for path in part_files
    ]


def test_each_bed_list_is_written_with_its_own_header(spark, tmp_path, monkeypatch):
    def read_output(table_name, list_name):
        return read_csv_parts(
            studies.get_study_folder(spark, str(tmp_path), table_name, list_name)
        )

    monkeypatch.setattr(studies, "RECORDS_PER_TASK", 10)
    patients_df = make_patients_df(spark, *WARD_PATIENTS)
    files_df = make_df(
        spark,
        CSV_FILE_SCHEMA,
        [dict(zip(CSV_FILE_SCHEMA.names, file)) for file in BED_LIST_FILES.items()],
    )
    cells_df = write_study_tables(patients_df, files_df, str(tmp_path))

    ((header, first_row, second_row),) = read_output("base", "odd/a=b.csv")
    extra_columns = [
        "name_csv_csv",
        "dose",
        "dose.1",
        "Dose",
        "name_csv",
        "age.year_csv",
        "x,\ny",
    ]
    assert header == [*base_table(patients_df).columns, *extra_columns]
    assert first_row[-7:] == ["Bo", ' 1, "or"\n2', *"23456"] and second_row[-7:] == [
        "Di",
        *[""] * 6,
    ]
    row = dict(zip(header, first_row, strict=True))
    assert (row["name"], row["age.year"], row["lastName"]) == (
        WARD_PATIENTS[0]["name"],
        "7",
        "",
    )
    assert json.loads(row["vitals"])[0]["timestamp"] == "2024-01-01T01:00:00.000000Z"

    ((header, first_row, _),) = read_output("features", "odd/a=b.csv")
    assert header == [
        *FEATURE_COLUMNS,
        *COHORT_BED_KEY,
        "dose",
        "dose.1",
        "Dose",
        "name_csv",
        "x,\ny",
    ]
    assert dict(zip(header, first_row, strict=True))["isRelevantHistory"] == "true"

    parts = read_output("features", "long")
    assert len(parts) == 4 and {tuple(part[0][46:]) for part in parts} == {
        (*COHORT_BED_KEY[::-1], "n")
    }
    features_df = read_study_table(spark, str(tmp_path), "features", "long")
    assert_rows(
        features_df.select("name", "n"),
        [(WARD_PATIENTS[0]["name"], str(n)) for n in range(90)],
    )
    assert read_output("base", "unmatched") == read_output("features", "refused") == []
    assert_rows(
        StoredTable(spark, f"{tmp_path}/report").read().drop("list"),
        [
            ("odd/a=b.csv", "[]", 3, 2),
            ("long", "[]", 90, 90),
            ("unmatched", "[]", 1, 0),
            ("refused", '["hospital_name","unit_name"]', 0, 0),
        ],
    )

    selected_cells_df = cells_df.filter(
        "file_path LIKE 'odd%' AND position IN (1, 3, 5, 7, 10)"
    ).drop("file_path")
    assert_rows(
        selected_cells_df,
        [
            (1, 1, "a", "name", "name_csv_csv", "Bo", WARD_PATIENTS[0]["name"]),
            (1, 5, "a", "bed_no", None, "01", "01"),
            (1, 7, "a", "dose.1", "dose.1", "2", "2"),
            (1, 10, "a", "age.year", "age.year_csv", "5", None),
            (3, 1, "b", "name", "name_csv_csv", "Di", None),
            (3, 5, "b", "bed_no", None, "2", "2"),
            (3, 7, "b", "dose.1", "dose.1", None, None),
            (3, 10, "b", "age.year", "age.year_csv", None, None),
        ],
    )


def test_arm_outcomes_match_hand_computed_values(spark):
    stays_by_bed = {"01": "A", "02": "B", "03": "C", "04": PLACEHOLDER_CPMRN}
    patients = [
        patient(stay, bedNo=bed, ICUAdmitDate=at(0))
        for bed, stay in stays_by_bed.items()
    ]
    enrollments = [(bed, "treated", "2024-01-02") for bed in stays_by_bed]
    enrollments += [
        ("01", "treated", "2024-01-03"),
        ("01", None, "2024-01-02"),
        ("02", None, "never"),
    ]
    columns = [*COHORT_BED_KEY, "study_arm", "enrolled_on"]
    cohort_df = spark.createDataFrame(
        [("North", "ICU", *row) for row in enrollments], columns
    )
    rates = {
        "A": [(1, 90), (1, 90), (2, 60), (30, 999), (48, 70)],
        "B": [(23.9, 80), (50, 83)],
    }
    rates |= {"C": [(1, 50)], PLACEHOLDER_CPMRN: [(1, 1), (50, 2)]}
    rows = [
        reading(stay, hour, float(hr), None)
        for stay in rates
        for hour, hr in rates[stay]
    ]
    participants_df = studies.participants(
        make_patients_df(spark, *patients), cohort_df
    )
    assert_rows(
        studies.compute_arm_outcomes(
            studies.compute_participant_means(
                participants_df, make_history_df(spark, *rows)
            )
        ),
        [
            ("treated", "HR", 3, 2, 77.5, 76.5, 4.0),
            ("treated", "RR", 3, 0, None, None, None),
            (None, "HR", 1, 1, 75.0, 70.0, None),
            (None, "RR", 1, 0, None, None, None),
        ],
    )


def find_unmatched_texts(document: dict, flag: str) -> list[str]:
    rule = KEYWORD_RULES[flag]
    note_headings = {"notesDiagnoses": "Diagnosis", "notesSummary": "Summary"}
    fields = document | {
        name: extract_notes(document, heading)
        for name, heading in note_headings.items()
    }
    values = (
        extract_orders(document).values()
        if flag == "orders"
        else map(fields.get, rule.targets)
    )
    texts = (
        text
        for value in values
        for text in (value if isinstance(value, list) else [value])
    )
    lowercase_texts = (text.lower() for text in texts if text)
    return [
        text for text in lowercase_texts if not any(term in text for term in rule.terms)
    ]


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.68), ("sf0.1", 0.77)])
def test_proposals_have_correct_counts_add_coverage_and_generalize_to_holdout(
    spark, test_data, scale, least
):
    data_dir = str(test_data / scale)
    documents = {row["_id"]: row for row in table_rows(data_dir, "patients")}
    reviews = table_rows(data_dir, "chart_reviews")
    cases = [
        row
        for row in reviews
        if row["distress"] is not None and row["_id"] in documents
    ]
    charts = [documents[row["_id"]] for row in cases]
    texts = {
        flag: [find_unmatched_texts(chart, flag) for chart in charts]
        for flag in KEYWORD_RULES
    }

    def count_labels(case_indices):
        return Counter(
            (cases[n]["holdout"], cases[n]["distress"]) for n in case_indices
        )

    proposals = keyword_suggestions(spark, data_dir).orderBy("place").collect()
    covered = set()
    assert [row.place for row in proposals] == list(range(1, 21))[: len(proposals)]
    for flag, phrase, _, *counts in proposals:
        assert re.fullmatch(r"[^\W\d_]+([\W\d_]+[^\W\d_]+){0,2}", phrase)
        matched = {
            n
            for n, chart_texts in enumerate(texts[flag])
            if any(phrase in text for text in chart_texts)
        }
        match_counts = count_labels(matched)
        assert counts == [
            n
            for holdout in (False, True)
            for n in (
                match_counts[holdout, 0] + match_counts[holdout, 1],
                match_counts[holdout, 1],
            )
        ]
        assert count_labels(matched - covered)[False, True]
        covered |= matched
    match_counts, total_counts = count_labels(covered), count_labels(range(len(cases)))
    sensitivity, false_positive_rate = (
        match_counts[True, label] / total_counts[True, label] for label in (True, False)
    )
    assert (sensitivity + 1 - false_positive_rate) / 2 >= least


def test_proposals_are_independent_of_holdout_labels_and_partitioning(spark, data_dir):
    patients_df = tables.patients(spark, data_dir)
    reviews_df = tables.read(spark, data_dir, "chart_reviews")
    flipped_df = reviews_df.withColumn(
        "distress", F.col("distress") != F.col("holdout")
    ).repartition(3)
    first_df, second_df = (
        propose_keywords(patients_df, labels_df, limit=3)
        for labels_df in (reviews_df, flipped_df)
    )
    assert_rows(first_df.drop("holdout_distress"), second_df.drop("holdout_distress"))


def test_study_writes_do_not_broadcast_patient_rows(spark, tmp_path):
    files_df = make_df(
        spark,
        CSV_FILE_SCHEMA,
        [{"file_path": "long", "csv_text": BED_LIST_FILES["long"]}],
    )
    with plans_of_writes() as plans:
        cells_df = write_study_tables(
            make_patients_df(spark, *WARD_PATIENTS), files_df, str(tmp_path)
        )
    study_plans = [
        plan for path, plan in plans.items() if re.search("/(base|features)/", path)
    ]
    assert len(study_plans) == 2 and not any(
        "BroadcastExchange" in plan for plan in study_plans
    )
    assert cells_df.count() == 90 * 4
