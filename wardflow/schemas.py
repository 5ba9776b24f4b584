"""Schemas and key columns for the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STAY_KEY = ("cpmrn", "encounter")
READING_KEY = (*STAY_KEY, "vitalTimestamp", "HR", "RR")
HISTORY_FLAGS = ("isChosenForExperiment", "isDischarged")
UNIT_KEY = ("hospitalName", "unitName")
BED_KEY = (*UNIT_KEY, "bedNo")
COHORT_BED_KEY = ("hospital_name", "unit_name", "bed_no")

ORDER_STATUSES = ("active", "pending", "completed")

# Maps each order type to the field that holds its item text.
ORDER_KINDS = {
    "medications": "name",
    "labs": "investigation",
    "diets": "name",
    "communications": "title",
    "bloods": "title",
    "procedures": "name",
    "vents": "name",
}

# Top-level patient document fields that the jobs retain.
RETAINED_FIELDS = tuple("""
    _id covidDetails orders io roxIndex initialSymtoms allergies chiefComplaint
    otherComplications signsAtAdmission symptomsAtAdmission underlyingMedicalConditions
    pastMedicalHistory chronic immune diagnoses markedToWriteNotes communicatedOrders pressors
    pastPatientMonitorIds apacheScore ventFreeDays name lastName onSet patientImage heightCm
    weightKg IBW BMI MRN CPMRN bedNo camera hospitalName unitName hospitalLogo ICUAdmitDate
    isCurrentlyAdmitted encounters isolation createdBy commandCenterID hospitalID unitID
    transferHistory documents days vitals sbar summary code_blue createdAt updatedAt __v
    lastOpened notes ICUDischargeDate age dob sex address PCP motherInfo weightUnit gestationAge
    birthWeight birthWeightUnit weightHistory severity
    """.split())

# VARIANT column of an ingested table that stores every retained field in full, unwrapped.
WHOLE_DOCUMENT_COLUMN = "wholeDocument"

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def leaves(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every non-struct field. Arrays and maps are not traversed."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, data_type in leaves(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


AGE_SCHEMA = record(year=INT, month=INT, day=INT, hour=INT, minute=INT)
VITALS_SCHEMA = ArrayType(
    record(timestamp=TIMESTAMP, isVerified=BOOLEAN, daysHR=DOUBLE, daysRR=DOUBLE)
)
LAB_REPORT_SCHEMA = record(
    label=TEXT, reportedAt=TEXT, attributes=MapType(TEXT, record(value=TEXT, unit=TEXT))
)
NOTE_SCHEMA = record(
    content=ArrayType(
        record(components=ArrayType(record(displayName=TEXT, value=TEXT)))
    )
)
ORDER_LISTS_SCHEMA = record(
    **{kind: ArrayType(record(**{field: TEXT})) for kind, field in ORDER_KINDS.items()}
)

PATIENT_SCHEMA = record(
    _id=TEXT,
    CPMRN=TEXT,
    encounters=TEXT,
    MRN=TEXT,
    hospitalName=TEXT,
    unitName=TEXT,
    bedNo=TEXT,
    isCurrentlyAdmitted=BOOLEAN,
    ICUAdmitDate=TIMESTAMP,
    ICUDischargeDate=TIMESTAMP,
    updatedAt=TIMESTAMP,
    name=TEXT,
    lastName=TEXT,
    sex=TEXT,
    age=AGE_SCHEMA,
    chiefComplaint=TEXT,
    otherComplications=TEXT,
    onSet=TEXT,
    initialSymtoms=TEXT_ARRAY,
    symptomsAtAdmission=TEXT_ARRAY,
    signsAtAdmission=TEXT_ARRAY,
    diagnoses=TEXT_ARRAY,
    chronic=TEXT_ARRAY,
    immune=TEXT_ARRAY,
    allergies=TEXT_ARRAY,
    documents=ArrayType(LAB_REPORT_SCHEMA),
    notes=record(finalNotes=ArrayType(NOTE_SCHEMA)),
    orders=record(**dict.fromkeys(ORDER_STATUSES, ORDER_LISTS_SCHEMA)),
    vitals=VITALS_SCHEMA,
)


def prune_patient_schema(*field_names: str) -> StructType:
    """Return the patient schema pruned to ``_id`` and the given top-level fields."""
    return StructType(
        [field for field in PATIENT_SCHEMA if field.name in ("_id", *field_names)]
    )


HISTORY_SCHEMA = record(
    cpmrn=TEXT,
    encounter=TEXT,
    hospitalName=TEXT,
    unitName=TEXT,
    bedNo=TEXT,
    HR=DOUBLE,
    RR=DOUBLE,
    vitalTimestamp=TIMESTAMP,
    admissionTime=TIMESTAMP,
    isChosenForExperiment=BOOLEAN,
    isDischarged=BOOLEAN,
)

PATIENT_SNAPSHOT_SCHEMA = record(
    run_id=LONG,
    _id=TEXT,
    CPMRN=TEXT,
    encounters=TEXT,
    hospitalName=TEXT,
    unitName=TEXT,
    bedNo=TEXT,
    isCurrentlyAdmitted=BOOLEAN,
    ICUAdmitDate=TIMESTAMP,
    vitals=VITALS_SCHEMA,
)

SNAPSHOT_RUN_SCHEMA = record(run_id=LONG, run_at=TIMESTAMP, finished=BOOLEAN)
EXPORT_LINE_SCHEMA = record(line_id=LONG, body=TEXT)
CSV_FILE_SCHEMA = record(file_path=TEXT, csv_text=TEXT)
CASE_REVIEW_SCHEMA = record(_id=TEXT, distress=BOOLEAN, holdout=BOOLEAN)
KEYWORD_RULE_SCHEMA = record(rule_name=TEXT, keywords=TEXT_ARRAY, targets=TEXT_ARRAY)
LAB_RULE_SCHEMA = record(
    rule_name=TEXT,
    label=TEXT,
    thresholds=ArrayType(record(analyte=TEXT, low=DOUBLE, high=DOUBLE)),
)
