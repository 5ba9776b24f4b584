"""Match a study cohort's bed list to patients.

Bed keys are compared as exact strings, and nulls never match. Both sides are deduplicated by bed
before the join, so beds with many former occupants or repeated cohort rows do not cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.functions.values import identifier
from wardflow.operators.distress import FEATURE_COLUMNS, project_features
from wardflow.operators.joins import join_lookup, semi_join_by_keys
from wardflow.operators.patients import (
    admitted,
    as_written,
    get_preferred_ids,
    with_note_values,
)
from wardflow.operators.vitals import stay_key_columns
from wardflow.schemas import (
    BED_KEY,
    RETAINED_FIELDS,
    COHORT_BED_KEY,
    WHOLE_DOCUMENT_COLUMN,
    leaves,
)

COLLISION_SUFFIX = "_csv"

COHORT_TO_PATIENT_COLUMNS = dict(zip(COHORT_BED_KEY, BED_KEY))
PATIENT_TO_COHORT_COLUMNS = dict(zip(BED_KEY, COHORT_BED_KEY))


def get_cohort_beds(cohort: DataFrame) -> DataFrame:
    """Return the cohort's distinct bed keys, renamed to match the patient columns."""
    return cohort.select(*COHORT_BED_KEY).toDF(*BED_KEY).distinct()


def get_cohort_patients(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return one document for the current or most recent occupant of each cohort bed.

    Occupants are selected from a narrow projection; a second scan returns only their full rows.
    """
    occupants = get_preferred_ids(patients, BED_KEY).join(
        get_cohort_beds(cohort), list(BED_KEY)
    )
    return semi_join_by_keys(patients, occupants.select("_id"), ["_id"])


def join_cohort_columns(occupants: DataFrame, cohort: DataFrame) -> DataFrame:
    """Inner join each cohort row to its bed's occupant, with the patient columns first.

    The cohort's bed key is dropped, and names that collide with patient fields get suffix ``_csv``.
    """
    used_names = {name.lower() for name in occupants.columns}
    used_names |= {".".join(path).lower() for path, _ in leaves(occupants.schema)}
    if WHOLE_DOCUMENT_COLUMN in occupants.columns:
        used_names |= {name.lower() for name in RETAINED_FIELDS}
    aliases = {}
    for name in cohort.columns:
        if name not in COHORT_BED_KEY:
            aliases[name] = name
            while aliases[name].lower() in used_names:
                aliases[name] += COLLISION_SUFFIX
            used_names.add(aliases[name].lower())
    renamed_cohort = cohort.toDF(
        *({**aliases, **COHORT_TO_PATIENT_COLUMNS}[name] for name in cohort.columns)
    )
    joined = join_lookup(renamed_cohort, occupants, BED_KEY, "inner")
    return joined.select(*map(identifier, [*occupants.columns, *aliases.values()]))


def cohort_base_table(
    patients: DataFrame, cohort: DataFrame, list_columns: bool = True
) -> DataFrame:
    """Build the cohort's base table, with one row per matched cohort row.

    If ``list_columns`` is false, omit the cohort columns and return one row per matched bed.
    """
    occupants = with_note_values(get_cohort_patients(patients, cohort))
    return as_written(
        join_cohort_columns(occupants, cohort) if list_columns else occupants
    )


def build_cohort_feature_table(flagged: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the flagged occupant's features and the cohort columns for each matched cohort row.

    Cohort columns that collide with a feature column, such as ``name``, are dropped.
    """
    feature_names = {name.lower() for name in FEATURE_COLUMNS}
    cohort_columns = [
        name for name in cohort.columns if name.lower() not in feature_names
    ]
    features = project_features(
        flagged.withColumnsRenamed(PATIENT_TO_COHORT_COLUMNS), COHORT_BED_KEY
    )
    joined = join_lookup(
        cohort.select(*map(identifier, cohort_columns)),
        features,
        COHORT_BED_KEY,
        "inner",
    )
    return joined.select(*map(identifier, [*FEATURE_COLUMNS, *cohort_columns]))


def get_enrolled_stays(patients: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the stay key of each admitted patient in a cohort bed."""
    enrolled = join_lookup(
        admitted(patients), get_cohort_beds(cohort), BED_KEY, "left_semi"
    )
    return enrolled.select(stay_key_columns())
