"""Tests for reading, typing and storing raw exports. All documents are synthetic."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from tests import plain, tables
from tests.comparing import assert_rows, settings
from tests.odd_tables import write_table
from tests.rows import at, make_export_lines_df, patient, make_patients_df
from wardflow import (
    HistoryStore,
    KeywordRule,
    StoredTable,
    base_table,
    distress_features,
    ingest_export,
    load_vitals_from_export,
    read_export,
    read_patients,
    with_rules,
)
from wardflow.jobs import exports
from wardflow.jobs.exports import (
    IngestReport,
    rejected_table,
    upsert_export,
    build_wide_base_table,
)
from wardflow.operators.documents import (
    parse_valid_documents,
    get_current_documents,
    parse_lines,
    to_portable_documents,
    get_rejected_lines,
)
from wardflow.operators.patients import as_written
from wardflow.schemas import HISTORY_SCHEMA, RETAINED_FIELDS, PATIENT_SCHEMA
from wardflow.session import DUPLICATE_KEYS_SETTING
from wardflow.sources.lines import read_numbered_lines

MEDICATIONS = [
    {"name": ["a", "b"]},
    "junk",
    {"freeText": "Inj."},
    {"name": "c", "orderedBy": "d"},
]
DOCUMENT = {
    "_id": {"$oid": "a1"},
    "CPMRN": "A",
    "encounters": 1,
    "isCurrentlyAdmitted": True,
    "immune": {"text": "on steroids"},
    "vitals": [
        {
            "timestamp": {"$date": {"$numberLong": "1704070800000"}},
            "isVerified": 1,
            "daysHR": " 80 ",
            "verifiedBy": {"$oid": "n1"},
        },
        "stray",
    ],
    "documents": [
        {"label": "ABG", "reportedAt": {"$date": "2024-01-01T08:00:00.5+01:00"}}
    ],
    "orders": {"active": {"medications": MEDICATIONS}},
    "address": {"town": "Ys", "zip.code": "z9"},
    "transferHistory": [{"by": {"$oid": "b2"}, "at": {"$date": "2024-01-01"}}],
    "billing": {"plan": "self"},
    "syncToken": "t1",
}


def as_json(patients_df):
    return patients_df.selectExpr("to_json(struct(*))")


def test_json_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    bodies = [f'{{"_id": "{number}"}}' if number % 7 else "" for number in range(300)]
    (tmp_path / "a.jsonl").write_text("\n".join(bodies[:40]) + "\n")
    (tmp_path / "b.jsonl").write_text("\n".join(bodies[40:250]))
    (tmp_path / "c.jsonl.gz").write_bytes(
        gzip.compress("\n".join(bodies[250:]).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_export(spark, str(tmp_path))
    # Restoring the setting simulates splits changing when executors are added or removed.
    assert lines_df.rdd.getNumPartitions() > 5
    assert_rows(lines_df.union(lines_df), [*enumerate(bodies, 1)] * 2)
    plan = (
        parse_valid_documents(lines_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        plan.count("Exchange") == plan.count("BroadcastExchange") == 1
        and "Sort" not in plan
    )


def test_file_report_locates_corrupt_lines_across_splits(spark, tmp_path):
    valid_jsonl = "".join(f'{{"_id": "{number}"}}\r\n' for number in range(300))
    files = {
        "a": valid_jsonl,
        "b": valid_jsonl + '\n[]\n{}\n{"_id"\n' + valid_jsonl,
        "c": "",
        "d": valid_jsonl[:-4],
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        report_df = exports.build_file_report(read_numbered_lines(spark, str(tmp_path)))
    assert_rows(
        [(Path(row.file).name, *row[1:]) for row in report_df.collect()],
        [
            ("a", 1, 300, 300, 0, 0, 0, 0, None, False),
            ("b", 301, 604, 600, 1, 1, 1, 1, 301, False),
            ("d", 905, 300, 299, 0, 1, 0, 0, 300, True),
        ],
    )


def test_ingest_stores_full_typed_documents_and_quarantines_invalid_lines(
    spark, tmp_path
):
    lines_df = make_export_lines_df(spark, DOCUMENT, DOCUMENT, '{"_id": "cut')
    table = StoredTable(spark, str(tmp_path))
    assert ingest_export(lines_df, table) == IngestReport(3, 1, 1)
    assert_rows(
        rejected_table(spark, str(tmp_path)).read(), [(3, "not_json", '{"_id": "cut')]
    )

    assert table.read().select(*PATIENT_SCHEMA.names).schema == PATIENT_SCHEMA
    stored_df = read_patients(spark, str(tmp_path))
    assert_rows(
        stored_df.select(
            "vitals", "documents.reportedAt", "orders.active.medications.name"
        ),
        [
            (
                [(at(1), True, 80.0, None)],
                ["2024-01-01T07:00:00.500000"],
                ["a", "b", "c"],
            )
        ],
    )
    whole_document = stored_df.first().wholeDocument.toPython()
    assert whole_document.keys() == DOCUMENT.keys() - {"billing", "syncToken"}
    assert whole_document["transferHistory"] == [
        {"at": "2024-01-01T00:00:00", "by": "b2"}
    ]
    assert (whole_document["vitals"][0]["verifiedBy"], whole_document["vitals"][1]) == (
        "n1",
        "stray",
    )


def test_ingest_parses_once_and_does_not_deduplicate_rejected_lines(spark, tmp_path):
    lines_df = make_export_lines_df(spark, {"_id": "a"}, *[{"name": "no id"}] * 2)
    table = StoredTable(spark, str(tmp_path))
    with patch(
        "wardflow.operators.documents.parse_lines", wraps=parse_lines
    ) as parse_spy:
        assert ingest_export(lines_df, table) == IngestReport(3, 2, 1)
    assert parse_spy.call_count == 1
    assert table.read().columns == [*PATIENT_SCHEMA.names, "wholeDocument", "line_id"]
    rejected_df = rejected_table(spark, str(tmp_path)).read()
    assert_rows(
        rejected_df, [(line_id, "no_id", '{"name": "no id"}') for line_id in (2, 3)]
    )


def test_export_without_valid_documents_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="none of the export's 2 lines"):
        ingest_export(
            make_export_lines_df(spark, "", "null"),
            StoredTable(spark, f"{tmp_path}/patients"),
        )
    (tmp_path / "export.jsonl").write_text("cursor lost\n")
    with pytest.raises(ValueError, match="none of the export's 1 lines"):
        load_vitals_from_export(
            spark, f"{tmp_path}/export.jsonl", f"{tmp_path}/history"
        )
    assert not StoredTable(spark, f"{tmp_path}/patients").exists()


def test_initial_load_writes_csv_history(spark, tmp_path):
    null_key_document = DOCUMENT | {"_id": "a2", "CPMRN": None}
    (tmp_path / "export.jsonl").write_text(
        f"{json.dumps(DOCUMENT)}\n[]\n{json.dumps(null_key_document)}\n"
    )
    report = load_vitals_from_export(
        spark, f"{tmp_path}/export.jsonl", f"{tmp_path}/history"
    )
    assert (report.documents_read, report.lines_quarantined) == (2, 1)
    assert (report.rows_added, report.rows_quarantined) == (1, 1)
    partition_dir = Path(HistoryStore(spark, f"{tmp_path}/history").table.paths()[0])
    assert {
        line
        for file in partition_dir.glob("*.csv")
        for line in file.read_text().splitlines()
    } == {
        ",".join(HISTORY_SCHEMA.names),
        "A,1,,,,80.0,,2024-01-01T01:00:00.000000Z,,false,false",
    }


def test_upsert_export_is_idempotent(spark, odd_dir, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    lines_df = tables.export(spark, odd_dir)
    upsert_export(lines_df, table, tables.patients(spark, odd_dir))
    first_run_df = table.read()
    assert_rows(upsert_export(lines_df, table).select("action").distinct(), [("kept",)])
    assert_rows(as_json(table.read()), as_json(first_run_df))
    assert_rows(
        rejected_table(spark, str(tmp_path)).read(), plain.rejected_documents(odd_dir)
    )


def test_upsert_does_not_rewrite_unaffected_month_partitions(spark, tmp_path):
    initial_documents = [
        {"_id": month, "ICUAdmitDate": f"2024-{month}-01"}
        for month in ("01", "03", "05")
    ]
    table = StoredTable(spark, str(tmp_path))
    ingest_export(make_export_lines_df(spark, *initial_documents), table)
    paths_before = set(table.paths())
    updated_document = {
        "_id": "05",
        "ICUAdmitDate": "2024-07-01",
        "updatedAt": "2024-07-02",
        "name": "new",
    }
    upsert_export(make_export_lines_df(spark, updated_document), table)
    assert (len(paths_before & set(table.paths())), len(table.paths())) == (2, 3)
    assert_rows(
        table.read().select("_id", "name"), [("01", None), ("03", None), ("05", "new")]
    )


def test_retained_fields_are_available_to_rules_and_output_tables(spark, tmp_path):
    typed_df = make_patients_df(
        spark, patient("b", orders={"active": {"medications": [{"name": "e"}]}})
    )
    upsert_export(
        make_export_lines_df(spark, DOCUMENT),
        StoredTable(spark, str(tmp_path)),
        typed_df,
    )
    stored_df = read_patients(spark, str(tmp_path))
    assert_rows(
        base_table(stored_df).select("_id", "`address.town`"),
        [("a1", "Ys"), ("b", None)],
    )
    suffix_by_transform = {as_written: "", distress_features: "", base_table: ".whole"}
    for transform, suffix in suffix_by_transform.items():
        rows = (
            transform(stored_df)
            .sort("_id")
            .select(f"`orders.active.medications{suffix}`")
            .collect()
        )
        assert [json.loads(cell) for (cell,) in rows] == [MEDICATIONS, [{"name": "e"}]]
    rules = {
        "free": KeywordRule(["inj"], ["orders.active.medications[freeText]"]),
        "nurse": KeywordRule(["n1"], ["vitals[verifiedBy]"]),
        "dotted": KeywordRule(["z9"], ["address.zip.code"]),
        "no_column": KeywordRule(["ys", "self"], ["address", "billing.plan"]),
    }
    flags_df = with_rules(stored_df, rules).select("_id", *rules)
    assert_rows(
        flags_df, [("a1", True, True, True, False), ("b", False, False, False, False)]
    )


def test_direct_json_read_matches_ingested_table(spark, tmp_path):
    bodies = [DOCUMENT, DOCUMENT | {"diagnoses": "pneumonia"}, {"no": "id"}]
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, bodies)))
    ingest_export(
        make_export_lines_df(spark, *bodies), StoredTable(spark, f"{tmp_path}/stored")
    )
    ingested_df = read_patients(spark, f"{tmp_path}/stored")
    json_df = read_patients(spark, f"{tmp_path}/export.json", "json").select(
        *ingested_df.columns
    )
    assert_rows(as_json(json_df), as_json(ingested_df))
    assert_rows(
        json_df.selectExpr("_id", "diagnoses", "size(vitals)"),
        [("a1", ["pneumonia"], 1)],
    )


@pytest.mark.parametrize(
    "value",
    ["[" * 1100 + "]" * 1100, json.dumps("x" * 21_000_000), "7" * 2000],
    ids=["deep", "long", "digits"],
)
def test_lines_exceeding_parser_limits_are_validated_normally(spark, value):
    body = f'{{"_id": "a", "io": {value}}}'
    lines_df = make_export_lines_df(
        spark, body, body[:-1], body.replace(",", ""), value, body.replace("_id", "a")
    )
    expected_reasons = [
        (2, "not_json"),
        (3, "not_json"),
        (4, "not_object"),
        (5, "no_id"),
    ]
    assert_rows(get_rejected_lines(lines_df).drop("body"), expected_reasons)


def test_note_exceeding_parser_limit_is_ingested_and_searched_without_truncation(
    spark, tmp_path
):
    summary = "x" * 21_000_000 + ' "chest pain"'
    content = {"components": {"displayName": "Summary", "value": summary}}
    document = {
        "_id": {"$oid": "a"},
        "bedNo": 0,
        "notes": {"finalNotes": [{"content": content}]},
    }
    table = StoredTable(spark, str(tmp_path))
    assert ingest_export(make_export_lines_df(spark, document), table) == IngestReport(
        1, 0, 1
    )
    flagged_df = with_rules(
        table.read(), {"found": KeywordRule(['"chest pain"'], ["notesSummary"])}
    )
    summary_expr = "variant_get(wholeDocument, '$.notes.finalNotes[0].content.components.value', 'string')"
    result_df = flagged_df.selectExpr(
        "_id", "bedNo", "found", f"length({summary_expr})"
    )
    assert_rows(result_df, [("a", "0", True, len(summary))])


def test_values_exceeding_parser_depth_are_preserved_as_json_strings(spark):
    nested_json = '{"k": [' * 550 + '"]} \\" é", {"$oid": "b"}' + "]}" * 550
    body = f'{{"_id": "a", "io": [{nested_json}, 1, {nested_json}], "createdBy": {{"$oid": "c"}}}}'
    (normalized,) = normalize(spark, body)
    document_json = (
        get_current_documents(make_export_lines_df(spark, body))
        .selectExpr("to_json(wholeDocument)")
        .first()[0]
    )
    assert (
        normalized["createdBy"] == "c"
        and normalized["io"] == json.loads(document_json)["io"]
    )
    first, middle, last = normalized["io"]
    assert first == last and middle == 1
    depth = 0
    while not isinstance(first, str):
        (first,) = first.values() if isinstance(first, dict) else first
        depth += 1
    assert (
        depth == 97
        and '{"k": [' * 48 + '{"k": ' + first + "}" + "]}" * 48 == nested_json
    )


def test_valid_json_exceeding_variant_limits_raises(spark):
    with pytest.raises(Exception, match="export line 1 is valid JSON"):
        get_rejected_lines(
            make_export_lines_df(spark, {"_id": "a", "k" * 200_000: 1})
        ).collect()


def test_parsing_preserves_session_config(spark):
    with settings(spark, {DUPLICATE_KEYS_SETTING: "false"}):
        assert parse_valid_documents(make_export_lines_df(spark, DOCUMENT)).count() == 1
        assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "false"


def normalize(spark, *bodies):
    portable_df = to_portable_documents(
        parse_valid_documents(make_export_lines_df(spark, *bodies))
    )
    return [json.loads(row.document) for row in portable_df.sort("line_id").collect()]


def test_normalization_is_idempotent(spark):
    normalized = normalize(
        spark, DOCUMENT, {"_id": "m", "a": {"$oid": {"$oid": "}}"}, "more": 1}}
    )
    assert normalized[1] == {"_id": "m", "a": {"$oid": "}}", "more": 1}}
    assert normalize(spark, *normalized) == normalized


def test_normalization_unwraps_inner_wrappers_and_keeps_overflowing_numbers_numeric(
    spark,
):
    nested_document = {
        "_id": "n",
        "a": {"$oid": {"$oid": "x"}},
        "b": {"$date": {"$oid": "2024-01-01"}},
    }
    assert normalize(
        spark, nested_document, '{"_id": { "$oid": "h" }, "n": -1e400, "t": "Infinity"}'
    ) == [
        {"_id": "n", "a": {"$oid": "x"}, "b": {"$date": "2024-01-01"}},
        {"_id": "h", "n": float("-inf"), "t": "Infinity"},
    ]


def test_ingest_keeps_overflowing_numbers_numeric(spark):
    lines_df = make_export_lines_df(
        spark, '{"_id": "h", "weightKg": 1e400, "name": "Infinity", "billing": 1}'
    )
    whole_document = get_current_documents(lines_df).first().wholeDocument.toPython()
    assert whole_document == {"_id": "h", "weightKg": float("inf"), "name": "Infinity"}


def test_wide_table_handles_special_characters_in_paths_without_array_search(spark):
    keys = ["a", "A", "", 'q"}', "back\\slash", "{", "é\n😀", "`", "x.y"]
    address = {key: f"under {key}" for key in keys} | {"x": {"y": "second"}}
    lines_df = make_export_lines_df(
        spark, {"_id": "a", "address": address}, {"_id": "b"}
    )
    wide_df = build_wide_base_table(parse_valid_documents(lines_df))
    assert (
        "array_position" not in wide_df._jdf.queryExecution().optimizedPlan().toString()
    )
    with_address, without_address = (
        row[2:-2] for row in wide_df.sort("line_id").collect()
    )
    assert with_address == tuple(f"under {key}" for key in sorted(keys)) and set(
        without_address
    ) == {None}


def test_numbers_in_notes_and_orders_are_formatted_without_trailing_zeros(
    spark, tmp_path
):
    note = {"content": {"components": {"displayName": "Summary", "value": 37.0}}}
    orders = {"active": {"diets": [{"name": {"litres": 2.0}}]}}
    body = json.dumps({"_id": "a", "notes": {"finalNotes": [note]}, "orders": orders})
    write_table(tmp_path, "patient_export", [{"line_id": 1, "body": body}])
    assert exports.note_values(spark, str(tmp_path)).first().notesSummary == ["37"]
    assert (
        exports.order_texts(spark, str(tmp_path)).first().order_text == '{"litres":2}'
    )


def test_wide_table_has_column_for_every_retained_leaf_field(spark, any_tables):
    wide_df = build_wide_base_table(
        parse_valid_documents(tables.export(spark, any_tables))
    )
    paths = [name.partition("#")[0] for name in wide_df.columns]
    rows_by_line_id = {row[0]: dict(zip(paths, row)) for row in wide_df.collect()}
    for line_id, _, document in plain.documents(any_tables):
        cells = rows_by_line_id.pop(line_id)
        assert cells.pop("notesDiagnoses") == plain.extract_notes(document, "Diagnosis")
        assert cells.pop("notesSummary") == plain.extract_notes(document, "Summary")
        retained_fields = [
            field for field in document.items() if field[0] in RETAINED_FIELDS
        ]
        for path, json_type, value in plain.nodes(retained_fields, open_lists=False):
            if json_type not in ("object", "null"):
                cell, value = cells.pop(path), plain.normalize_extended_json(
                    value, Counter()
                )
                assert (cell if isinstance(value, str) else json.loads(cell)) == value
        assert {path for path, cell in cells.items() if cell is not None} == {"line_id"}
    assert not rows_by_line_id


def test_wide_table_assigns_unique_column_names_to_thousands_of_paths(spark, tmp_path):
    days = {f"d{number}": number for number in range(2100)}
    body = {
        "_id": "a",
        "name": "N",
        "days": days,
        "address": {"zip_code": 1, "zip": {"code": 2}},
    }
    write_table(tmp_path, "patient_export", [{"line_id": 1, "body": json.dumps(body)}])
    row = exports.export_wide_base_table(spark, str(tmp_path)).first()
    assert len(row.asDict()) == len(row) == 2107 and (row.name, row.days_d2099) == (
        "N",
        "2099",
    )
    assert (row.address_zip_code, row["address_zip_code#2"]) == ("2", "1")


def test_wide_query_returns_every_document(spark, odd_dir):
    wide_df = exports.export_wide_base_table(spark, odd_dir)
    assert_rows(
        wide_df.select("line_id", "_id"),
        [record[:2] for record in plain.documents(odd_dir)],
    )
