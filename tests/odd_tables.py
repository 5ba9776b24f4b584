"""Generate small edge-case tables with many ties, nulls, duplicates and schema mismatches.

All values, including the corrupted JSON and CSV, are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.tables import SCHEMAS
from wardflow.schemas import (
    HISTORY_SCHEMA,
    COHORT_BED_KEY,
    ORDER_KINDS,
    ORDER_STATUSES,
    PATIENT_SCHEMA,
    TEXT,
    TEXT_ARRAY,
    record,
)
from wardflow.sources.csv_files import COHORT_EXTRA_COLUMNS

COHORT_LIST_SCHEMA = record(
    **dict.fromkeys((*COHORT_BED_KEY, *COHORT_EXTRA_COLUMNS), TEXT)
)
ALL_SCHEMAS = {**SCHEMAS, "cohort_list": COHORT_LIST_SCHEMA}

# The days after this date include a daylight saving transition in the test session's time zone.
START = datetime(2024, 3, 9, tzinfo=UTC)

PHRASES = [
    "Severe PNEUMONIA",
    "no pneumonia",
    "asthma",
    "ASHTMA",
    "pneumonías",
    "pnemonia",
    "chest",
    "pain",
    "denies chest pain; chest pain at night",
    "piano chest pain",
    "Universal donor",
    "NIV",
    "without niv",
    "lasix",
    "Lasik",
    " Lasix ",
    "heart  disease",
    "heart disease",
    "sweatings",
    "FIÈVRE",
    "0.9% Na+/K+",
    'it\'s \\ "quoted"',
    "two\nlines",
    "${spark.app.name}",
    "",
    " ",
    None,
]
REPORT_TIMES = [
    "2024-03-10",
    "2024-03-10T00:00:00",
    "2024-03-10T05:30:00+05:30",
    "2024-03-10T02:30:00",
    "2024-03-10T06:00:00.000Z",
    "2024-03-09T06:00:00.000001",
    "2024-03-11T12:00:00-0330",
    "1899-01-01",
    "1969-12-31T23:59:59.5Z",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "awaited",
    "2024-02-30",
    "2024-03-10 06:00:00",
    "2024-03-10\n",
    "2024-3-1",
]
LAB_VALUES = [
    "7.35",
    "7.349",
    " 7.1 ",
    "20",
    "19.9",
    "300",
    "3.01e2",
    "+400.",
    ".5",
    "NaN",
    "7,31",
    ">600",
    "7.1d",
    "Infinity",
    "\t7",
    "negative",
    " NIL ",
    "0",
    "",
    None,
]
LABELS = ["ABG", "ABG", "abg", "RBS", "RBS", "Urine Routine", "URINE ROUTINE", None]
WRONG_TYPE_VALUES = [None, 7, "stray", ["nested"], {}, True]
KEYWORD_RULES = [
    ("signs", ["fièvre", "", None, "0.9%", ".*"], ["chronic", "onSet", None]),
    ("it's", ["'s \\", "${spark.app.name}"], ["notesSummary", "immune"]),
    ("lines", ["o\nl", "stable\x01stable"], ["diagnoses"]),
    ("orders", ["stable"], ["orders.pending.communications[title]"]),
    ("unknown", ["a", "2"], ["Chronic", "documents[label]", "age.month"]),
    ("deep", ["ys", "f00"], ["address.town", "transferHistory[by]", "address", "*"]),
    ("items", ['"isverified":1', "t00:00"], ["vitals", "ICUAdmitDate", "billing.plan"]),
    ("blank", None, None),
]
LAB_RULES = [
    ("gas", "ABG", [None, {"analyte": "pH", "low": 7.35, "high": 300.0}]),
    ("urine", "URINE ROUTINE", [{"analyte": "rbs", "high": 0.0}, {"low": 9.0}]),
    ("open", "RBS", [{"analyte": "rbs"}]),
    ("unlabelled", None, [{"analyte": "pH", "low": 9.0}]),
    ("blank", "RBS", None),
]


def write_table(
    data_dir: Path, table: str, rows: list[dict], name: str | None = None
) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(ALL_SCHEMAS[table]))
    pq.write_table(arrow_table, data_dir / f"{name or table}.parquet")


def write_empty_tables(data_dir: Path) -> str:
    for table in ALL_SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    for table, rows in EdgeCaseRowGenerator(seed).tables().items():
        write_table(data_dir, table, rows)
    return str(data_dir)


class EdgeCaseRowGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, factory, max_size: int = 3):
        """Return None or a random list that may be empty or contain nulls."""
        items = [
            None if self.random() < 0.08 else factory()
            for _ in range(self.randint(0, max_size))
        ]
        return None if self.random() < 0.08 else items

    def time(self):
        offset = timedelta(
            hours=2 * self.randrange(48), microseconds=self.pick(0, 0, 0, 0, 1, -1)
        )
        return self.pick(
            *[START + offset] * 18, None, datetime(1969, 12, 30, tzinfo=UTC) + offset
        )

    def recent_time(self):
        return self.pick(*[START + timedelta(hours=12 * self.randrange(8))] * 6, None)

    def phrase(self):
        return self.choice(PHRASES) if self.random() < 0.4 else "stable"

    def flag(self):
        return self.pick(True, True, False, None)

    def stay(self):
        cpmrn = self.pick("CP-UNREGISTERED", *[f"{self.randrange(30):02d}"] * 2)
        return self.pick(*[cpmrn] * 12, "", None), self.pick(*["1"] * 10, "01", None)

    def bed(self):
        return (
            self.pick(
                *["Quorvane Central"] * 5,
                'North, "East"',
                " quorvane central",
                "",
                None,
            ),
            self.pick(*["MICU 1"] * 6, "Ünit\r\n2", None),
            self.pick("01", "01", "1", "2", "3", "2.0", "B-1", "0", None),
        )

    def rates(self):
        return self.pick(80.0, 80.0, 81.5, 0.0, None), self.pick(
            24.0, 25.0, 30.0, 30.0, 12.0, None
        )

    def entry(self):
        hr, rr = self.rates()
        return {
            "timestamp": self.time(),
            "isVerified": self.flag(),
            "daysHR": hr,
            "daysRR": rr,
        }

    def report(self):
        analytes = self.sample(
            ["pH", "ph", "HCO3", "rbs", "urine ketones"], self.randint(2, 5)
        )
        attributes = {
            name: self.pick(
                *[{"value": self.choice(LAB_VALUES), "unit": self.phrase()}] * 6, None
            )
            for name in analytes
        }
        return {
            "label": self.choice(LABELS),
            "reportedAt": self.choice(REPORT_TIMES * 4 + INVALID_TIMESTAMPS),
            "attributes": self.pick(*[attributes] * 9, None),
        }

    def note(self):
        def make_component():
            heading = self.pick("Diagnosis", "Summary", "diagnosis", "Summary ", None)
            return {"displayName": heading, "value": self.phrase()}

        return {
            "content": self.some(lambda: {"components": self.some(make_component, 4)})
        }

    def patient(self, number: int) -> dict:
        row = {
            field.name: (
                self.phrase() if field.dataType == TEXT else self.some(self.phrase)
            )
            for field in PATIENT_SCHEMA
            if field.dataType in (TEXT, TEXT_ARRAY)
        }
        orders = {
            status: {
                kind: self.some(lambda key=key: {key: self.phrase()}, 1)
                for kind, key in ORDER_KINDS.items()
            }
            for status in self.sample(ORDER_STATUSES, 2)
        }
        row["CPMRN"], row["encounters"] = self.stay()
        row["hospitalName"], row["unitName"], row["bedNo"] = self.bed()
        return row | {
            "_id": f"{number * 37 % 211:03d}",
            "MRN": self.pick(*[f"M{self.randrange(90)}"] * 2, "", None),
            "isCurrentlyAdmitted": self.flag(),
            "ICUAdmitDate": self.recent_time(),
            "ICUDischargeDate": self.pick(self.recent_time(), None),
            "updatedAt": self.recent_time(),
            "age": self.pick(
                {"year": self.randrange(90), "month": 2}, {"year": None}, None
            ),
            "documents": self.some(self.report, 9),
            "notes": self.pick(*[{"finalNotes": self.some(self.note)}] * 9, None),
            "orders": self.pick(*[orders] * 9, None),
            "vitals": self.some(self.entry, 14),
        }

    def reading(self, patients: list[dict]) -> dict:
        patient = self.choice(patients)
        entry = self.choice([*(patient["vitals"] or []), None, None]) or self.entry()
        hr = self.pick(*[entry["daysHR"]] * 40, 835.0, 160.0)
        values = (
            patient["CPMRN"],
            patient["encounters"],
            *self.bed(),
            hr,
            entry["daysRR"],
        )
        flags = self.flag(), self.pick(*[False] * 12, True, None)
        return dict(
            zip(
                HISTORY_SCHEMA.names, (*values, entry["timestamp"], self.time(), *flags)
            )
        )

    def loosen(self, value, key: str = ""):
        """Convert a typed value to a random export representation, occasionally of the wrong type."""
        if self.random() < 0.02:
            return self.choice(WRONG_TYPE_VALUES)
        if isinstance(value, datetime):
            millis = {"$numberLong": str(round(value.timestamp() * 1000))}
            naive_iso = value.replace(tzinfo=None).isoformat()
            invalid_date = self.pick(
                {"$date": "never"},
                {"$date": naive_iso, "zone": 1},
                {"$date": 5},
                millis,
            )
            valid_dates = [
                naive_iso,
                value.isoformat(),
                {"$date": naive_iso},
                {"$date": millis},
            ]
            return self.pick(*valid_dates * 3, invalid_date)
        if isinstance(value, dict):
            return {
                k: self.loosen(v, k) for k, v in value.items() if self.random() < 0.95
            }
        if isinstance(value, list):
            items = [self.loosen(item) for item in value]
            return items[0] if items and self.random() < 0.15 else items
        if key == "reportedAt" and value:
            return self.pick(value, {"$date": value})
        if isinstance(value, bool):
            return self.pick(*[value] * 6, int(value), str(value).lower(), "")
        if isinstance(value, float):
            return self.pick(value + 0.25, int(value), f" {value} ", "NaN")
        if isinstance(value, str) and self.random() < 0.15:
            return self.pick(
                [value, None, "second"], {"text": value, "rank": 1}, 12, 350.0, 7.25
            )
        return value

    def export_bodies(self, patients: list[dict]) -> list[str]:
        bodies = [
            "",
            " \t\r\n",
            "null",
            "[1]",
            '"text"',
            "{}",
            '{"_id": 5}',
            '{"_id": {"$oid": 5}}',
            '{"_id": {"$oid": "a", "more": 1}}',
            '{"_id": "cut',
            '{"_id": "a"} {"_id": "b"}',
            '{"_id": "a"}]',
            '{"_id": "a"}, 1',
            '{"_id": "a", "x": NaN}',
            "{'_id': 'a'}",
            '{"_id": "first", "_id": "twice", "bedNo": 1.50, "CPMRN": 1e2, "encounters": -0}',
            ' {"_id": "", "n": "{\\"$oid\\":\\"in text\\"}", "k\\"ey": {"": {"$oid": "q\\"$1"}}} ',
            '{"_id": "deep", "io": '
            + '{"a": [' * 30
            + '{"$date": "2024-03-10"}'
            + "]}" * 30
            + "}",
            '{"_id": "far", "createdAt": {"$date": {"$numberLong": "9223372036854775807"}}}',
            '{"_id": "in", "a": {"$date": {"$oid": "x"}}, "b": {"$oid": {"$date": "2024-03-10"}}}',
            '{"_id": "cases", "address": {"town": "x", "Town": "y"}, "apacheScore": 3000000000}',
        ]
        for _ in range(150):
            existing_ids = patients[0]["_id"], self.choice(patients)["_id"]
            _id = self.pick(*existing_ids, f"new{self.randrange(30)}")
            document = self.loosen(
                self.patient(0) | {"apacheScore": 12, "address": {"town": "Ys"}}
            )
            if isinstance(document, dict):
                document |= {
                    "_id": self.pick(_id, {"$oid": _id}),
                    "billing": {"plan": "self"},
                    "transferHistory": [
                        {"by": {"$oid": "f00"}, "at": self.loosen(self.time())}
                    ],
                }
            bodies += [
                json.dumps(document, ensure_ascii=self.random() < 0.5)
            ] * self.pick(1, 1, 2)
        return bodies

    def csv_file(self, number: int, rows: list[dict], columns: list[str]) -> dict:
        def format_cell(value):
            if isinstance(value, datetime):
                return self.pick(*[value.isoformat()] * 9, *INVALID_TIMESTAMPS[:1])
            if isinstance(value, (bool, float)):
                return self.pick(str(value), str(value).upper(), f" {value}", "n/a")
            return value

        header = self.sample(columns, len(columns) - self.pick(0, 0, 1))
        buffer = io.StringIO(newline="")
        writer = csv.writer(buffer, lineterminator=self.pick("\n", "\r\n"))
        writer.writerow(header)
        for row in rows:
            cells = [format_cell(row.get(name, self.phrase())) for name in header]
            writer.writerow(
                self.pick(*[cells] * 9, cells[:-2], [*cells, "surplus"], [], [""])
            )
        csv_text = buffer.getvalue()
        content = self.pick(csv_text, csv_text.rstrip("\r\n"), "\ufeff" + csv_text)
        return {
            "file_path": f"desk {number}/a=b.csv",
            "csv_text": content if number else "",
        }

    def listing(self) -> dict:
        enrolled_on = self.pick(
            "2024-03-09", "2024-03-10", "2024-03-12", "2024-02-30", "2024-3-10", None
        )
        arm = self.pick("control", "Control", "treatment", None)
        hospital, unit, bed = self.bed()
        bed = self.pick(*[bed] * 5, "001.0 ", "99")
        return dict(
            zip(
                COHORT_LIST_SCHEMA.names,
                (hospital, unit, bed, arm, enrolled_on, "Ada", self.phrase()),
            )
        )

    def tables(self) -> dict[str, list[dict]]:
        patients = [self.patient(number) for number in range(120)]
        history = [self.reading(patients) for _ in range(900)]
        history += self.sample(history, 60)
        bodies = self.export_bodies(patients)
        history_csv_columns = [*HISTORY_SCHEMA.names, "reviewNote", "x"]
        run_hours = {5: 30, 2: 36, 9: 42, 3: 48, 4: 48, 7: 60, 8: 72, 1: 24}
        tables = {
            "patients": patients,
            "vitals_history": history,
            "patient_export": [
                {"line_id": line_id, "body": body}
                for line_id, body in zip(self.sample(range(1000), len(bodies)), bodies)
            ],
            "snapshot_runs": [
                {
                    "run_id": run_id,
                    "run_at": START + timedelta(hours=hour),
                    "finished": run_id != 9,
                }
                for run_id, hour in run_hours.items()
            ],
            "patient_snapshots": [
                row
                | {"run_id": run_id, "vitals": [*(row["vitals"] or []), self.entry()]}
                for run_id in (2, 3, 4, 5, 7, 8, 9, 11)
                for row in self.choices(patients, k=60)
                if run_id != 7 or not row["isCurrentlyAdmitted"]
            ],
            "history_files": [
                self.csv_file(
                    n, self.sample(history, 30 * (n % 4)), history_csv_columns
                )
                for n in range(10)
            ],
            "cohort_list": [self.listing() for _ in range(80)],
            "cohort_files": [
                self.csv_file(
                    n,
                    [self.listing() for _ in range(6 * (n % 4))],
                    COHORT_LIST_SCHEMA.names,
                )
                for n in range(14)
            ],
            "case_reviews": [
                {
                    "_id": f"{number:03d}",
                    "distress": self.flag(),
                    "holdout": number % 3 == 0,
                }
                for number in range(150)
            ],
            **{
                table: [dict(zip(SCHEMAS[table].names, rule)) for rule in rules]
                for table, rules in (
                    ("keyword_rules", KEYWORD_RULES),
                    ("lab_rules", LAB_RULES),
                )
            },
        }
        return tables | {"chart_reviews": tables["case_reviews"] * 2}
