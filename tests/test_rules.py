"""Tests for keyword and lab rules against manually derived expected results."""

from __future__ import annotations

import random

import pytest

from tests import tables
from tests.comparing import assert_rows
from tests.rows import make_df, make_export_lines_df, patient, make_patients_df
from wardflow import (
    KeywordRule,
    LabRule,
    Limit,
    base_table,
    distress_features,
    with_note_values,
    with_rules,
)
from wardflow.jobs.exports import compute_line_flags
from wardflow.jobs.flags import build_diagnosis_catalogue, find_unlisted_diagnoses
from wardflow.operators.distress import FEATURE_COLUMNS, FLAGS
from wardflow.operators.rules import (
    apply_keyword_rules,
    apply_lab_rules,
    find_keyword_rule_matches,
)
from wardflow.schemas import KEYWORD_RULE_SCHEMA
from wardflow.session import materialize


def report(label, reported_at=None, **analytes):
    attributes = {name: {"value": value} for name, value in analytes.items()}
    return {"label": label, "reportedAt": reported_at, "attributes": attributes}


def labs(*reports):
    return {"documents": list(reports)}


def make_ketone_labs(ketone_attribute):
    urine_report = {
        "label": "URINE Routine",
        "attributes": {"urine ketones": ketone_attribute},
    }
    return labs(report("RBS", rbs=350), {"attributes": {}}, urine_report)


def notes(*contents):
    return {"notes": {"finalNotes": [{"content": content} for content in contents]}}


def make_note_content(display_name, value):
    return {"components": [{"displayName": display_name, "value": value}]}


CASES = {
    "case is ignored": ({"diagnoses": [None, "Severe PNEUMONIA"]}, {"diagnosis"}),
    "keywords keep their spelling": ({"diagnoses": "asthma"}, set()),
    "a phrase cannot span items": ({"initialSymtoms": ["chest", "pain"]}, set()),
    "negation is ignored": ({"chiefComplaint": "no chest pain"}, {"symptoms"}),
    "objects in a list are searched": (
        {"chronic": [{"n": "heart disease"}]},
        {"history"},
    ),
    "an object field is not": ({"diagnoses": {"n": "pneumonia"}}, set()),
    "no word boundaries": (
        {
            "orders": {
                "pending": {"bloods": [{"title": ["Universal donor"]}, "junk", {}]}
            }
        },
        {"orders"},
    ),
    "communications are not searched": (
        {"orders": {"active": {"communications": [{"title": "lasix"}]}}},
        set(),
    ),
    "only the first content item counts": (
        notes(
            [
                make_note_content("Plan", "rest"),
                make_note_content("Diagnosis", "pneumonia"),
            ]
        ),
        set(),
    ),
    "an empty note costs only itself": (
        notes([], make_note_content("Summary", "sweating")),
        {"history"},
    ),
    "limits are strict": (
        labs(report("ABG", pH=7.35, HCO3=20), report("RBS", rbs=300)),
        set(),
    ),
    "there is no upper pH limit": (labs(report("ABG", pH=7.6)), set()),
    "older reports never fill in": (
        labs(report("ABG", "2024-01-01", pH=7.1), report("ABG", "2024-01-02", HCO3=24)),
        set(),
    ),
    "ties go to the first report": (
        labs(
            report("ABG", "2024-01-01T00:00:00", pH=7.1),
            report("ABG", "2024-01-01T05:30:00+05:30", pH=7.4),
        ),
        {"abg"},
    ),
    "an unreadable time selects the first report": (
        labs(
            report("ABG", pH=7.1),
            report("ABG", "junk"),
            report("ABG", "2024-01-09", pH=7.4),
        ),
        {"abg"},
    ),
    "labels and analytes are exact": (
        labs(report("abg", pH=7.1), report("ABG", ph=7.1)),
        set(),
    ),
    "numbers may be text": (labs(report("RBS", rbs=" 301 ")), {"rbs"}),
    "NaN is no number": (labs(report("RBS", rbs="NaN")), set()),
    "a bare attribute has no value": (
        labs({"label": "RBS", "attributes": {"rbs": 400}}),
        set(),
    ),
    "any ketone entry counts": (
        make_ketone_labs({"value": "negative"}),
        {"rbs", "ketosis"},
    ),
    "the text 0 is an entry": (make_ketone_labs("0"), {"rbs", "ketosis"}),
    "the number 0 is none": (make_ketone_labs(0), {"rbs"}),
    "an empty object is none": (make_ketone_labs({}), {"rbs"}),
}


@pytest.fixture(scope="module")
def flags_by_case(spark):
    lines_df = make_export_lines_df(
        spark, *({"_id": name} | fields for name, (fields, _) in CASES.items())
    )
    return {row._id: row for row in compute_line_flags(lines_df).collect()}


@pytest.mark.parametrize("case", CASES)
def test_flags_match_expected_values(flags_by_case, case):
    actual_flags = {flag: flags_by_case[case][column] for flag, column in FLAGS.items()}
    assert actual_flags == {flag: flag in CASES[case][1] for flag in FLAGS}


def test_keyword_rules_handle_each_target_data_type(spark):
    df = spark.sql("""SELECT
        1205 AS number,
        array(named_struct('tags', array('a', 'Needle'), 'size', 1205)) AS records,
        array(map('key', 'needle')) AS maps,
        parse_json('[1, "needle"]') AS loose,
        array(parse_json('{"k\\\\"": ["needle"]}'), parse_json('3')) AS loose_records,
        named_struct('inner', 'needle') AS nested""")
    matched_targets = (
        "number",
        "records",
        "records[tags]",
        "records[size]",
        "maps[key]",
        "loose",
    )
    matched_targets += ('loose_records[k"]', "nested.inner")
    unmatched_targets = (
        "nested",
        "absent",
        "records[Tags]",
        "number[key]",
        "maps[other]",
        "records[tags",
    )
    rules = {
        target: KeywordRule(["NEEDLE", "20"], [target])
        for target in matched_targets + unmatched_targets
    }
    results = df.select([rule.column(df.schema) for rule in rules.values()]).first()
    assert dict(zip(rules, results)) == {
        target: target in matched_targets for target in rules
    }


def test_custom_rules_and_note_headings_add_columns(spark):
    document = patient(
        "a", **labs(report("CBC", Hb="7")), **notes([make_note_content("Plan", "Wean")])
    )
    with_plans_df = with_note_values(
        make_patients_df(spark, document), {"plans": "Plan"}
    )
    rules = {
        "anaemic": LabRule("cbc", [Limit("Hb", 8, 18)], ignore_case=True),
        "weaning": KeywordRule(["wean"], ["plans"]),
    }
    assert_rows(
        with_rules(with_plans_df, rules).select("plans", *rules),
        [(["Wean"], True, True)],
    )


def test_missing_columns_are_skipped_and_returned_as_null(spark):
    features_df = distress_features(
        spark.sql("SELECT 'a' AS _id, 'Tiredness' AS chiefComplaint")
    )
    assert tuple(features_df.columns) == FEATURE_COLUMNS and len(FEATURE_COLUMNS) == 46
    populated_fields = {
        name: value for name, value in features_df.first().asDict().items() if value
    }
    assert populated_fields == {
        "_id": "a",
        "chiefComplaint": "Tiredness",
        "isRelevantSymptoms": True,
    }


def test_flattened_base_table_produces_same_features(spark, odd_dir):
    patients_df = tables.patients(spark, odd_dir)
    assert_rows(
        distress_features(base_table(patients_df)), distress_features(patients_df)
    )


@pytest.mark.parametrize(
    "apply, table",
    [(apply_keyword_rules, "keyword_rules"), (apply_lab_rules, "lab_rules")],
)
def test_all_rules_are_applied_when_batched_across_scans(spark, odd_dir, apply, table):
    patients_df = tables.patients(spark, odd_dir)
    rules_df = tables.read(spark, odd_dir, table)
    assert_rows(
        apply(patients_df, rules_df, rules_per_scan=3), apply(patients_df, rules_df)
    )


def test_large_rule_set_uses_single_scan_and_matches_literal_substrings(spark):
    rng = random.Random(0)

    def make_random_text(max_length):
        return "".join(
            rng.choices("abAB .*(\\|É😀\n\x01", k=rng.randint(0, max_length))
        )

    targets = ["chiefComplaint", "diagnoses", "chronic", "absent", None]
    rules = [
        (
            f"r{n}",
            [make_random_text(5), make_random_text(4), None],
            rng.sample(targets, 2),
        )
        for n in range(1000)
    ]
    rules += [("z" * n, ["z" * n], targets) for n in range(1, 60)]
    patient_rows = [
        patient(
            str(n),
            chiefComplaint=make_random_text(60) + "z" * n,
            diagnoses=[make_random_text(9), None, make_random_text(9)],
        )
        for n in range(50)
    ]
    patients_df = materialize(make_patients_df(spark, *patient_rows))
    rules_df = make_df(
        spark,
        KEYWORD_RULE_SCHEMA,
        [dict(zip(KEYWORD_RULE_SCHEMA.names, rule)) for rule in rules],
    )
    result_df = apply_keyword_rules(patients_df, rules_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and sorted(result_df.inputFiles()) == sorted(
        patients_df.inputFiles()
    )

    def matches_rule(row, keywords, rule_targets):
        fields = {
            "chiefComplaint": [row["chiefComplaint"]],
            "diagnoses": row["diagnoses"],
        }
        texts = [
            text.lower()
            for target in rule_targets
            for text in fields.get(target, [])
            if text
        ]
        return any(
            keyword.lower() in text for text in texts for keyword in keywords if keyword
        )

    expected = [
        (row["_id"], name, matches_rule(row, *rule))
        for row in patient_rows
        for name, *rule in rules
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    matches_df = find_keyword_rule_matches(patients_df, rules_df, rules_per_scan=600)
    assert sorted(matches_df.collect()) == sorted(
        record[:2] for record in expected if record[2]
    )


def test_diagnosis_is_unlisted_when_only_mentioned_in_free_text(spark):
    note = {
        "content": [
            {"components": [{"displayName": "Summary", "value": "gout, SEPSIS"}]}
        ]
    }
    patients_df = make_patients_df(
        spark,
        patient(
            "listed",
            diagnoses=[" Sepsis ", "Gout", "rare", "RARE"],
            chiefComplaint="sepsis",
        ),
        patient(
            "within", diagnoses=["urosepsis", "gout", "", None], chiefComplaint="sepsis"
        ),
        patient("noted", diagnoses=["sepsis", "", None], notes={"finalNotes": [note]}),
        patient(
            "no list",
            chiefComplaint="no gout, gout, rare",
            otherComplications="Sepsis?",
        ),
        patient("elsewhere", chronic=["gout"]),
    )
    catalogue_df = build_diagnosis_catalogue(patients_df)
    assert_rows(catalogue_df, [("gout",), ("sepsis",)])
    expected = [("noted", "gout"), ("no list", "gout"), ("no list", "sepsis")]
    assert_rows(find_unlisted_diagnoses(patients_df, catalogue_df), expected)
