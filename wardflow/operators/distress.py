"""Compute the seven respiratory-distress flags and build their feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.keywords import KeywordRule
from wardflow.functions.labs import LabRule, Limit, PresenceRule, ReportRule
from wardflow.functions.values import identifier
from wardflow.functions.variants import cell_at, document_as_variant
from wardflow.schemas import (
    AGE_SCHEMA,
    ORDER_KINDS,
    ORDER_STATUSES,
    PATIENT_SCHEMA,
    TEXT,
    WHOLE_DOCUMENT_COLUMN,
    leaves,
)

# Maps each flag's short name to its column name.
FLAGS = {
    "diagnosis": "isRelevantDiagnose",
    "symptoms": "isRelevantSymptoms",
    "history": "isRelevantHistory",
    "orders": "isRelevantOrder",
    "abg": "isAbgAbnormal",
    "rbs": "isRbsAbnormal",
    "ketosis": "isDiabeticKetosis",
}
FLAG_COLUMNS = tuple(FLAGS.values())

# Communications are excluded from the search because they are messages, not treatments.
SEARCHED_ORDER_FIELDS = {
    kind: field for kind, field in ORDER_KINDS.items() if kind != "communications"
}

# Clinical keywords and the fields to search. These exact spellings, including "Ashtma",
# "tachypneoa" and "formetarol", define the flags: correcting one changes the stored features.
KEYWORD_RULES = {
    "diagnosis": KeywordRule(
        keywords=(
            "post surgery",
            "Ashtma",
            "bronchiectasis",
            "pneumonia",
            "lung abscess",
            "interstitial lung disease",
            "pulmonary edema",
            "Diabetic ketosis",
            "tachypneoa",
            "orthopnea",
        ),
        targets=("signsAtAdmission", "diagnoses", "notesDiagnoses"),
    ),
    "symptoms": KeywordRule(
        keywords=(
            "Breathlessness",
            "shortness of breath",
            "tiredness",
            "chest pain",
            "sudden onset sweating",
            "abdominal pain",
            "decreased urination",
            "increased urination",
        ),
        targets=(
            "initialSymtoms",
            "chiefComplaint",
            "otherComplications",
            "symptomsAtAdmission",
        ),
    ),
    "history": KeywordRule(
        keywords=(
            "uncontrolled diabetes",
            "heart disease",
            "abdomen pain",
            "sweating",
            "trauma to chest",
            "post surgery",
            "major surgery",
            "chest pain",
            "breathlessness",
        ),
        targets=("chronic", "immune", "notesSummary"),
    ),
    "orders": KeywordRule(
        keywords=(
            "nebulizer",
            "NIV",
            "o2 face mask",
            "nasal cannula",
            "salbutamol",
            "formetarol",
            "inhalational hydrocortisone",
            "aspirin",
            "sodium bicarb infusion",
            "soda bicarb",
            "bicarb infusion",
            "lasix",
            "furosemide",
            "intercostal drainage tube",
            "insulin infusion",
        ),
        targets=tuple(
            f"orders.{status}.{kind}[{field}]"
            for status in ORDER_STATUSES
            for kind, field in SEARCHED_ORDER_FIELDS.items()
        ),
    ),
}

# Clinical lab rules: blood gas acidosis, high random blood sugar and urine ketones.
ABG = LabRule("ABG", (Limit("pH", low=7.35), Limit("HCO3", low=20)))
RBS = LabRule("RBS", (Limit("rbs", high=300),))
KETONE_RULE = PresenceRule("urine routine", "urine ketones", ignore_case=True)

# Feature table columns, in output order.
FEATURE_COLUMNS = (
    "_id",
    "name",
    "lastName",
    "initialSymtoms",
    "allergies",
    "chiefComplaint",
    "otherComplications",
    "onSet",
    "signsAtAdmission",
    "symptomsAtAdmission",
    "chronic",
    "immune",
    "vitals",
    *(f"age.{field}" for field in AGE_SCHEMA.names),
    *(
        f"orders.{status}.{kind}"
        for status in ORDER_STATUSES
        for kind in ORDER_KINDS
        if (status, kind) != ("active", "communications")
    ),
    "notes.finalNotes",
    *FLAG_COLUMNS,
)


def with_rules(
    patients: DataFrame, rules: Mapping[str, KeywordRule | ReportRule]
) -> DataFrame:
    """Add one non-null boolean column per rule. Use this to build additional features."""
    rule_columns = {name: rule.column(patients.schema) for name, rule in rules.items()}
    return patients.withColumns(rule_columns)


def with_distress_flags(patients: DataFrame) -> DataFrame:
    """Add the seven flags to nested documents or a flattened base table, without a shuffle.

    Ketosis requires both a high latest blood sugar and a ketone entry in the latest urine report,
    regardless of the time between the two.
    """
    flags, has_ketones = _compile_builtin_rules(patients.schema)
    has_ketosis = F.col(FLAGS["rbs"]) & has_ketones
    return patients.withColumns(flags).withColumn(FLAGS["ketosis"], has_ketosis)


@lru_cache(maxsize=16)
def _compile_builtin_rules(schema: StructType) -> tuple[dict[str, Column], Column]:
    """Build six flag expressions and the ketone check, cached for reuse across micro-batches."""
    rules = {**KEYWORD_RULES, "abg": ABG, "rbs": RBS}
    flags = {FLAGS[flag]: rule.column(schema) for flag, rule in rules.items()}
    return flags, KETONE_RULE.column(schema)


def project_features(
    flagged: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the feature columns with dotted names, then any ``extra_columns`` not yet included.

    Missing columns are filled with nulls. For ingested documents, values are rendered as strings
    and arrays are kept intact, as in the base table.
    """
    input_columns = {
        ".".join(path): identifier(*path) for path, _ in leaves(flagged.schema)
    }
    declared_types = {
        ".".join(path): data_type for path, data_type in leaves(PATIENT_SCHEMA)
    }
    is_ingested = WHOLE_DOCUMENT_COLUMN in flagged.columns
    if is_ingested:
        flagged = flagged.withColumn(
            WHOLE_DOCUMENT_COLUMN, document_as_variant(flagged.schema)
        )

    def resolve_column(name: str) -> Column:
        if is_ingested and name in FEATURE_COLUMNS and name not in FLAG_COLUMNS:
            return cell_at(WHOLE_DOCUMENT_COLUMN, name)
        if name in input_columns:
            return F.col(input_columns[name])
        data_type = (
            "boolean"
            if name in FLAG_COLUMNS
            else declared_types.get(name, TEXT).simpleString()
        )
        return F.lit(None).cast(data_type)

    output_names = dict.fromkeys((*FEATURE_COLUMNS, *extra_columns))
    return flagged.select([resolve_column(name).alias(name) for name in output_names])


def distress_features(
    patients: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table from nested or flattened patients, with one row per input row."""
    return project_features(with_distress_flags(patients), extra_columns)
