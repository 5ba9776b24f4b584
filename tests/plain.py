"""Row-by-row Python reference implementations of JSON and CSV queries that are awkward in SQL.

Each reference function is named after its query and takes the directory of input tables.
"""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise
from statistics import fmean, pstdev

from tests.comparing import comparable, table_rows
from wardflow.operators.distress import (
    FEATURE_COLUMNS,
    KEYWORD_RULES,
    SEARCHED_ORDER_FIELDS,
)
from wardflow.schemas import (
    HISTORY_SCHEMA,
    RETAINED_FIELDS,
    COHORT_BED_KEY,
    ORDER_STATUSES,
)

STAY_AND_BED_FIELDS = ("CPMRN", "encounters", "hospitalName", "unitName", "bedNo")
ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?", re.ASCII
)
DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


class JsonNumber(float):
    """A JSON number that preserves its original literal text."""

    def __init__(self, literal: str):
        self.written = literal


def parse_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject_constant,
    )


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_wrapped_value(value, key):
    return value[key] if isinstance(value, dict) and list(value) == [key] else None


def objects(value) -> list[dict]:
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def listed(value) -> list:
    return value if isinstance(value, list) else [value]


def compact_json(value) -> str:
    if isinstance(value, dict):
        fields = (
            f"{compact_json(key)}:{compact_json(value[key])}" for key in sorted(value)
        )
        return "{" + ",".join(fields) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact_json, value)) + "]"
    if isinstance(value, JsonNumber):
        return re.sub(r"(\.\d*[1-9])0+$|\.0+$", r"\1", value.written)
    return json.dumps(value, ensure_ascii=False)


def to_texts(values) -> list[str]:
    return [
        v if isinstance(v, str) else compact_json(v) for v in values if v is not None
    ]


def to_time(value) -> datetime | None:
    millis = get_wrapped_value(get_wrapped_value(value, "$date"), "$numberLong")
    text = get_wrapped_value(value, "$date") or value
    try:
        if millis is not None:
            return datetime(1970, 1, 1) + timedelta(
                milliseconds=int(to_key(millis) or "")
            )
        if isinstance(text, str) and ISO_TIMESTAMP_PATTERN.fullmatch(text):
            return comparable(datetime.fromisoformat(text))
    except (ValueError, OverflowError):
        pass
    return None


def to_number(value) -> float | None:
    is_numeric = isinstance(value, JsonNumber) or (
        isinstance(value, str) and DECIMAL.fullmatch(value)
    )
    return float(value) if is_numeric and math.isfinite(float(value)) else None


def to_key(value) -> str | None:
    return (
        value.written
        if isinstance(value, JsonNumber)
        else value if isinstance(value, str) else None
    )


def to_integer(value) -> int | None:
    fits_int32 = (
        isinstance(value, JsonNumber) and value.is_integer() and abs(value) < 2**31
    )
    return int(value) if fits_int32 else None


def classify_line(body: str) -> tuple[str | None, str | None, dict | None]:
    """Return (reason, None, None) for a rejected line, or (None, id, document) for a valid one."""
    if not body.strip(" \t\r\n"):
        return "blank", None, None
    try:
        value = parse_json(body)
    except ValueError:
        return "not_json", None, None
    if not isinstance(value, dict):
        return "not_object", None, None
    for candidate in (value.get("_id"), get_wrapped_value(value.get("_id"), "$oid")):
        if isinstance(candidate, str):
            return None, candidate, value
    return "no_id", None, None


def documents(data_dir: str) -> list[tuple[int, str, dict]]:
    rows = table_rows(data_dir, "patient_export")
    lines = ((row["line_id"], *classify_line(row["body"])) for row in rows)
    return [
        (line_id, _id, document)
        for line_id, reason, _id, document in lines
        if not reason
    ]


def sort_documents_by_version(data_dir: str) -> list[tuple[int, str, dict]]:
    def sort_key(item):
        return item[1], to_time(item[2].get("updatedAt")) or datetime.min, item[0]

    return sorted(documents(data_dir), key=sort_key)


def latest(data_dir: str) -> list[tuple[int, str, dict]]:
    return list(
        {item[1]: item for item in sort_documents_by_version(data_dir)}.values()
    )


def extract_notes(document: dict, heading: str) -> list[str]:
    return to_texts(
        component.get("value")
        for note in objects(get_nested(document, "notes", "finalNotes"))
        for content in listed(note.get("content"))[:1]
        for component in objects(listed(get_nested(content, "components")))
        if component.get("displayName") == heading
    )


def extract_orders(document: dict) -> dict[tuple[str, str], list[str]]:
    return {
        (status, kind): to_texts(
            value
            for order in objects(get_nested(document, "orders", status, kind))
            for value in listed(order.get(key))
        )
        for status in ORDER_STATUSES
        for kind, key in SEARCHED_ORDER_FIELDS.items()
    }


def latest_attributes(document: dict, matches_label) -> dict | None:
    reports = [
        report
        for report in objects(document.get("documents"))
        if isinstance(report.get("label"), str) and matches_label(report["label"])
    ]
    timestamps = [
        (
            datetime(1900, 1, 1)
            if raw_time in (None, "", {"$date": ""})
            else to_time(raw_time)
        )
        for raw_time in (report.get("reportedAt") for report in reports)
    ]
    if not reports:
        return None
    return reports[0 if None in timestamps else timestamps.index(max(timestamps))].get(
        "attributes"
    )


def compute_distress_flags(document: dict) -> tuple[bool, ...]:
    fields = {
        **{
            name: value
            for name, value in document.items()
            if not isinstance(value, dict)
        },
        "notesDiagnoses": extract_notes(document, "Diagnosis"),
        "notesSummary": extract_notes(document, "Summary"),
        **{
            f"orders.{status}.{kind}[{SEARCHED_ORDER_FIELDS[kind]}]": texts
            for (status, kind), texts in extract_orders(document).items()
        },
    }
    keyword_flags = [
        any(
            keyword.lower() in text.lower()
            for target in rule.targets
            for text in to_texts(listed(fields.get(target)))
            for keyword in rule.keywords
        )
        for rule in KEYWORD_RULES.values()
    ]

    def get_lab_value(label: str, analyte: str) -> float:
        number = to_number(
            get_nested(latest_attributes(document, label.__eq__), analyte, "value")
        )
        return math.nan if number is None else number

    urine_results = latest_attributes(
        document, lambda label: label.lower() == "urine routine"
    )
    high_glucose = get_lab_value("RBS", "rbs") > 300
    acidosis = get_lab_value("ABG", "pH") < 7.35 or get_lab_value("ABG", "HCO3") < 20
    return (
        *keyword_flags,
        acidosis,
        high_glucose,
        high_glucose and bool(get_nested(urine_results, "urine ketones")),
    )


def get_value_kind(value) -> str:
    if isinstance(value, dict):
        return {("$oid",): "id", ("$date",): "date"}.get(tuple(value), "object")
    kinds = {
        list: "list",
        str: "text",
        JsonNumber: "number",
        bool: "boolean",
        type(None): "null",
    }
    return kinds[type(value)]


def nodes(fields, open_lists: bool):
    for path, value in fields:
        yield path, get_value_kind(value), value
        if get_value_kind(value) == "object":
            yield from nodes(
                ((f"{path}.{key}", item) for key, item in value.items()), open_lists
            )
        elif get_value_kind(value) == "list" and open_lists:
            yield from nodes(((f"{path}[]", item) for item in value), open_lists)


def normalize_extended_json(value, replacement_counts: Counter):
    if get_value_kind(value) == "id" and isinstance(value["$oid"], str):
        replacement_counts["ids"] += 1
        return value["$oid"]
    if get_value_kind(value) == "date" and to_time(value):
        replacement_counts["dates"] += 1
        return to_time(value).isoformat()
    if isinstance(value, dict):
        return {
            key: normalize_extended_json(item, replacement_counts)
            for key, item in value.items()
        }
    return (
        [normalize_extended_json(item, replacement_counts) for item in value]
        if isinstance(value, list)
        else value
    )


def parse_csv(text: str) -> tuple[list[str], list[dict]]:
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    header = rows[0] if rows else []
    return header, [
        {name: cell or None for name, cell in zip(header, row)} for row in rows[1:]
    ]


def rejected_documents(data_dir: str):
    for row in table_rows(data_dir, "patient_export"):
        if reason := classify_line(row["body"])[0]:
            yield row["line_id"], reason, row["body"]


def flatten_documents(data_dir: str):
    for line_id, _, document in documents(data_dir):
        for path, kind, value in nodes(document.items(), open_lists=False):
            text_value = value if kind in ("text", "boolean") else None
            if kind == "id" and isinstance(value["$oid"], str):
                text_value = value["$oid"]
            if kind != "object":
                yield (
                    line_id,
                    path,
                    kind,
                    next(iter(to_texts([text_value])), None),
                    float(value) if kind == "number" else None,
                    to_time(value) if kind == "date" else None,
                    len(value) if kind == "list" else None,
                )


def export_field_shapes(data_dir: str):
    line_ids_by_shape = defaultdict(list)
    for line_id, _, document in documents(data_dir):
        for path, kind, _ in nodes(document.items(), open_lists=True):
            line_ids_by_shape[path, kind].append(line_id)
    return [
        (*shape, len(ids), len(set(ids)), min(ids))
        for shape, ids in line_ids_by_shape.items()
    ]


def note_values(data_dir: str):
    for line_id, _id, document in documents(data_dir):
        yield line_id, _id, extract_notes(document, "Diagnosis"), extract_notes(
            document, "Summary"
        )


def order_texts(data_dir: str):
    for line_id, _, document in documents(data_dir):
        for order_key, texts in extract_orders(document).items():
            yield from (
                (line_id, *order_key, position, text)
                for position, text in enumerate(texts, 1)
            )


def export_features(data_dir: str):
    return [
        (line_id, _id, *compute_distress_flags(document))
        for line_id, _id, document in documents(data_dir)
    ]


def export_ingest(data_dir: str):
    for line_id, _id, document in latest(data_dir):
        is_admitted = document.get("isCurrentlyAdmitted")
        array_paths = (["vitals"], ["documents"], ["notes", "finalNotes"])
        yield (
            _id,
            line_id,
            *(to_key(document.get(name)) for name in STAY_AND_BED_FIELDS),
            is_admitted if isinstance(is_admitted, bool) else None,
            to_time(document.get("ICUAdmitDate")),
            to_time(document.get("updatedAt")),
            *(len(objects(get_nested(document, *path))) for path in array_paths),
        )


def extract_kept_values(document: dict) -> dict:
    """Return the normalized retained fields keyed by dotted path, plus the extracted note lists."""
    retained = normalize_extended_json(
        {key: document[key] for key in document if key in RETAINED_FIELDS}, Counter()
    )
    values = {
        path: value
        for path, kind, value in nodes(retained.items(), False)
        if kind != "object"
    }
    headings = {"notesDiagnoses": "Diagnosis", "notesSummary": "Summary"}
    return values | {
        name: extract_notes(document, heading) for name, heading in headings.items()
    }


def any_field_rule_flags(data_dir: str):
    def get_target_texts(values: dict, target: str) -> list[str]:
        name, bracket, key = target.removesuffix("]").partition("[")
        if bracket:
            return to_texts(
                v for item in objects(values.get(name)) for v in listed(item.get(key))
            )
        return (
            []
            if isinstance(values.get(name), dict)
            else to_texts(listed(values.get(name)))
        )

    rule_rows = table_rows(data_dir, "keyword_rules")
    rules = {
        row["rule_name"]: (row["keywords"] or [], row["targets"] or [])
        for row in rule_rows
    } | {
        "free_text": (["inj"], ["orders.active.medications[freeText]"]),
        "district": (["z1"], ["address.area.code"]),
        "imaging": (["film"], ["documents[label]"]),
    }
    for _, _id, document in latest(data_dir):
        values = extract_kept_values(document)
        for name, (keywords, targets) in rules.items():
            texts = [
                text
                for target in targets
                if target
                for text in get_target_texts(values, target)
            ]
            yield _id, name, any(
                k.lower() in text.lower() for k in keywords if k for text in texts
            )


def export_cohort_job(data_dir: str):
    def priority_key(item):
        admitted_at = to_time(item[2].get("ICUAdmitDate")) or datetime.min
        return (
            item[2].get("isCurrentlyAdmitted") is not True,
            datetime.max - admitted_at,
            item[1],
        )

    output_fields = (
        "apacheScore address.town address.area.code transferHistory vitals".split()
    )
    output_fields += ["orders.active.medications", "orders.completed.medications"]
    patients_by_bed = {
        tuple(to_key(document.get(name)) for name in STAY_AND_BED_FIELDS[2:]): (
            _id,
            document,
        )
        for _, _id, document in sorted(latest(data_dir), key=priority_key, reverse=True)
    }
    for row in table_rows(data_dir, "cohort_list"):
        bed_key = tuple(map(row.get, COHORT_BED_KEY))
        if None not in bed_key and bed_key in patients_by_bed:
            _id, document = patients_by_bed[bed_key]
            values = map(extract_kept_values(document).get, output_fields)
            cells = (next(iter(to_texts([value])), None) or None for value in values)
            yield (
                _id,
                *bed_key,
                row["study_arm"],
                *compute_distress_flags(document),
                *cells,
            )


def export_upsert(data_dir: str):
    rows_by_id = {
        row["_id"]: (
            "kept",
            *(
                comparable(row[name])
                for name in (*STAY_AND_BED_FIELDS, "isCurrentlyAdmitted", "updatedAt")
            ),
            len(objects(row["vitals"])),
        )
        for row in table_rows(data_dir, "patients")
    }
    for _id, _, *stay_values, _, updated_at, vitals_count, _, _ in export_ingest(
        data_dir
    ):
        if _id not in rows_by_id:
            rows_by_id[_id] = ("inserted", *stay_values, updated_at, vitals_count)
        elif (updated_at or datetime.min) > (rows_by_id[_id][-2] or datetime.min):
            rows_by_id[_id] = ("updated", *stay_values, updated_at, vitals_count)
    return [(_id, *row) for _id, row in rows_by_id.items()]


def append_patients(data_dir: str):
    for row in table_rows(data_dir, "patients"):
        yield row["_id"], None, row["CPMRN"], row["bedNo"], get_nested(
            row, "age", "year"
        ), None, None
    for line_id, _id, document in documents(data_dir):
        yield (
            _id,
            line_id,
            to_key(document.get("CPMRN")),
            to_key(document.get("bedNo")),
            to_integer(get_nested(document, "age", "year")),
            to_integer(document.get("apacheScore")),
            to_key(get_nested(document, "address", "town")),
        )


def live_vitals_first_load(data_dir: str):
    for _, _, document in latest(data_dir):
        stay_and_bed = [to_key(document.get(name)) for name in STAY_AND_BED_FIELDS]
        if document.get("isCurrentlyAdmitted") is True and None not in stay_and_bed[:2]:
            for entry in objects(document.get("vitals")):
                rates = to_number(entry.get("daysHR")), to_number(entry.get("daysRR"))
                timestamps = to_time(entry.get("timestamp")), to_time(
                    document.get("ICUAdmitDate")
                )
                if entry.get("isVerified") and rates != (None, None):
                    yield (*stay_and_bed, *rates, *timestamps, False, False)


def stream_feature_upsert(data_dir: str):
    for line_id, _id, document in latest(data_dir):
        yield (
            _id,
            line_id,
            to_time(document.get("updatedAt")),
            *compute_distress_flags(document),
        )


def stream_flag_versions(data_dir: str):
    timelines = defaultdict(dict)
    for _, _id, document in sort_documents_by_version(data_dir):
        if updated_at := to_time(document.get("updatedAt")):
            timelines[_id][updated_at] = compute_distress_flags(document)
    for _id, timeline in timelines.items():
        starts = [next(timestamps) for _, timestamps in groupby(timeline, timeline.get)]
        for start, end in zip(starts, [*starts[1:], None]):
            yield (_id, start, end, *timeline[start])


def read_history_files(data_dir: str):
    parsers = {
        "double": to_number,
        "timestamp": to_time,
        "boolean": lambda cell: (cell or "").lower() == "true",
        "string": lambda cell: cell,
    }
    column_types = {field.name: field.dataType.typeName() for field in HISTORY_SCHEMA}
    for file in table_rows(data_dir, "history_files"):
        for row_number, record in enumerate(parse_csv(file["csv_text"])[1], 1):
            cells = (
                parsers[type_name](record.get(name))
                for name, type_name in column_types.items()
            )
            yield (file["file_path"], row_number, *cells, record.get("reviewNote"))


def get_flag_edits(data_dir: str) -> dict[tuple, bool]:
    edits = defaultdict(bool)
    for file in table_rows(data_dir, "history_files"):
        for record in parse_csv(file["csv_text"])[1]:
            stay_key = record.get("cpmrn"), record.get("encounter")
            flag = (record.get("isChosenForExperiment") or "").lower()
            if None not in stay_key and flag in ("true", "false"):
                rates = to_number(record.get("HR")), to_number(record.get("RR"))
                edits[*stay_key, *rates, to_time(record.get("vitalTimestamp"))] |= (
                    flag == "true"
                )
    return dict(edits)


def import_flag_edits(data_dir: str):
    edits = get_flag_edits(data_dir)
    for row in map(comparable, table_rows(data_dir, "vitals_history")):
        flag = edits.get(row[:2] + row[5:8], row[9])
        yield (*row[:9], flag, row[10], bool(flag) != bool(row[9]))


def extract_readings(documents: list[dict]) -> list[tuple]:
    """Return history rows, without flag columns, for admitted patients with a non-null stay key."""
    vital_fields = ("daysHR", "daysRR", "timestamp")
    return [
        comparable(
            (
                *map(row.get, STAY_AND_BED_FIELDS),
                *map(entry.get, vital_fields),
                row["ICUAdmitDate"],
            )
        )
        for row in documents
        if row["isCurrentlyAdmitted"] and None not in (row["CPMRN"], row["encounters"])
        for entry in objects(row["vitals"])
        if entry["isVerified"] and (entry["daysHR"], entry["daysRR"]) != (None, None)
    ]


def study_history(
    data_dir: str, enrol_at: datetime, import_at: datetime
) -> list[tuple]:
    """Return the history after applying finished runs, enrolment and flag import in time order."""
    *_, (_, rows) = _replay_study_steps(data_dir, enrol_at, import_at)
    return rows


def stream_audit_trail(
    data_dir: str,
    enrol_at: datetime = datetime(2024, 3, 31, 1, tzinfo=UTC),
    import_at: datetime = datetime(2024, 3, 31, 9, tzinfo=UTC),
) -> list[tuple]:
    """Count changes per step and stay, comparing rows by position since their order is stable."""
    changes = defaultdict(list)
    states = _replay_study_steps(data_dir, enrol_at, import_at)
    for step_number, ((_, before), (step, after)) in enumerate(pairwise(states), 1):
        for old, new in zip(before, after):
            if old[9:] != new[9:]:
                flag_changes = (new[10] > old[10], new[9] > old[9], new[9] < old[9])
                changes[step_number, *step, *new[:2]].append((0, 0, 0, *flag_changes))
        for new in after[len(before) :]:
            changes[step_number, *step, *new[:2]].append((1, new[9], 0, 0, 0, 0))
    return [(*key, *map(sum, zip(*counts))) for key, counts in changes.items()]


def _replay_study_steps(data_dir: str, enrol_at: datetime, import_at: datetime):
    """Yield (None, initial rows), then ((kind, id, time), resulting rows) for each step."""
    snapshots = table_rows(data_dir, "patient_snapshots")
    edits = get_flag_edits(data_dir)
    cohort_beds = {
        tuple(map(row.get, COHORT_BED_KEY))
        for row in table_rows(data_dir, "cohort_list")
    }
    enrolled_stays = {
        stay_and_bed[:2]
        for row in table_rows(data_dir, "patients")
        if row["isCurrentlyAdmitted"]
        and None not in (stay_and_bed := tuple(map(row.get, STAY_AND_BED_FIELDS)))
        and stay_and_bed[2:] in cohort_beds
    }

    def enrol(rows, _):
        return [
            (*row[:9], row[9] or row[:2] in enrolled_stays, row[10]) for row in rows
        ]

    def import_flags(rows, _):
        return [
            (*row[:9], edits.get(row[:2] + row[5:8], row[9]), row[10]) for row in rows
        ]

    def merge_snapshot(rows, run_id):
        run_patients = [row for row in snapshots if row["run_id"] == run_id]
        snapshot = extract_readings(run_patients)
        existing_keys = {row[:2] + row[5:8] for row in rows}
        sorted_rows = sorted(rows, key=lambda row: (row[7] or datetime.min, row[9]))
        chosen_by_stay = {row[:2]: row[9] for row in sorted_rows}
        active_stays = {row[:2] for row in snapshot}
        new_rows = (row for row in snapshot if row[:2] + row[5:8] not in existing_keys)
        updated_rows = [
            (*row[:10], row[10] or row[:2] not in active_stays) for row in rows
        ]
        return updated_rows + [
            (*row, chosen_by_stay.get(row[:2], False), False) for row in new_rows
        ]

    nonempty_run_ids = {
        row["run_id"] for row in snapshots if row["isCurrentlyAdmitted"]
    }
    runs = [
        run
        for run in table_rows(data_dir, "snapshot_runs")
        if run["run_id"] in nonempty_run_ids
    ]
    steps = [
        (run["run_at"], 0, run["run_id"], "run", merge_snapshot)
        for run in runs
        if run["finished"]
    ]
    steps += [
        (enrol_at, 1, 1, "enrolment", enrol),
        (import_at, 1, 2, "flag import", import_flags),
    ]
    existing_rows = map(comparable, table_rows(data_dir, "vitals_history"))
    rows = [
        (*row[:9], bool(row[9]), bool(row[10]))
        for row in existing_rows
        if None not in row[:2]
    ]
    yield None, rows
    for step_time, _, step_id, kind, apply_step in sorted(steps):
        rows = apply_step(rows, step_id)
        yield (kind, step_id, step_time), rows


def study_tables_job(data_dir: str):
    def priority_key(row):
        admitted_at = row["ICUAdmitDate"]
        return (
            not row["isCurrentlyAdmitted"],
            -admitted_at.timestamp() if admitted_at else math.inf,
            row["_id"],
        )

    lowest_priority_first = sorted(
        table_rows(data_dir, "patients"), key=priority_key, reverse=True
    )
    patients_by_bed = {
        tuple(map(row.get, STAY_AND_BED_FIELDS[2:])): row
        for row in lowest_priority_first
    }
    for file in table_rows(data_dir, "cohort_files"):
        header, records = parse_csv(file["csv_text"])
        for row_number, record in enumerate(records, 1):
            bed_key = tuple(map(record.get, COHORT_BED_KEY))
            for position, name in (
                enumerate(header, 1)
                if all(bed_key) and bed_key in patients_by_bed
                else ()
            ):
                patient = patients_by_bed[bed_key]
                cell = record.get(name)
                base_column = (
                    None
                    if name in COHORT_BED_KEY
                    else name + "_csv" * (name in patient)
                )
                output_value = (
                    patient[name] or None if name in FEATURE_COLUMNS else cell
                )
                cell_key = file["file_path"], row_number, position
                yield (*cell_key, patient["_id"], name, base_column, cell, output_value)


def read_cohort_files(data_dir: str):
    columns = (*COHORT_BED_KEY, "study_arm", "enrolled_on", "name", "remarks")
    for file in table_rows(data_dir, "cohort_files"):
        header, records = parse_csv(file["csv_text"])
        if set(COHORT_BED_KEY) <= set(header):
            for row_number, record in enumerate(records, 1):
                yield (file["file_path"], row_number, *map(record.get, columns))


def history_files_update(data_dir: str):
    existing_rows = [
        row[2:] for row in read_history_files(data_dir) if None not in row[2:4]
    ]
    snapshot = extract_readings(table_rows(data_dir, "patients"))
    active_stays = {row[:2] for row in snapshot}
    existing_keys = {row[:2] + row[5:8] for row in existing_rows}
    sorted_rows = sorted(
        existing_rows, key=lambda row: (row[7] or datetime.min, row[9])
    )
    chosen_by_stay = {row[:2]: row[9] for row in sorted_rows}
    for row in existing_rows:
        yield (*row[:10], row[10] or row[:2] not in active_stays, row[11])
    for row in snapshot:
        if row[:2] + row[5:8] not in existing_keys:
            round_trip_values = (None if value == "" else value for value in row)
            yield (*round_trip_values, chosen_by_stay.get(row[:2], False), False, None)


def rates_by_stay(data_dir: str) -> dict[tuple[str, str, str], list[float]]:
    series = defaultdict(list)
    for row in table_rows(data_dir, "vitals_history"):
        for measure in ("HR", "RR"):
            if None not in (row["cpmrn"], row["encounter"], row[measure]):
                series[row["cpmrn"], row["encounter"], measure].append(row[measure])
    return series


def clipped_vitals_baseline(data_dir: str):
    for key, values in rates_by_stay(data_dir).items():
        inliers, previous = values, None
        while inliers != previous:
            mean, threshold = fmean(inliers), 3 * pstdev(inliers) + 0.000001
            inliers, previous = [
                value for value in inliers if abs(value - mean) <= threshold
            ], inliers
        yield (
            *key,
            len(inliers),
            len(values) - len(inliers),
            fmean(inliers),
            min(inliers),
            max(inliers),
        )
