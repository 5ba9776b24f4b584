"""DuckDB statements of the queries in :mod:`wardflow.jobs.cohorts`."""

from wardflow.operators.distress import FLAGS
from wardflow.jobs.shared_sql import FLAG_COLUMNS_SQL, WITH

_BED_JOIN_CONDITION = (
    "hospital_name = hospitalName AND unit_name = unitName AND bed_no = bedNo"
)


def _normalize_bed_key(hospital_col: str, unit_col: str, bed_col: str) -> str:
    bed_number = rf"ltrim(regexp_replace(trim(lower({bed_col}), ' '), '\.0$', ''), '0')"
    return f"[trim(lower({hospital_col}), ' '), trim(lower({unit_col}), ' '), {bed_number}]"


READ_COHORT = "SELECT * FROM cohort_list"

COHORT_LOOKUP = f"""{WITH}
SELECT _id, CPMRN, encounters, hospitalName, unitName, bedNo, isCurrentlyAdmitted, ICUAdmitDate,
    occupants.name
FROM occupants SEMI JOIN cohort_list ON {_BED_JOIN_CONDITION}"""

COHORT_BASE_TABLE = f"""{WITH}
SELECT _id, CPMRN, encounters, hospitalName, unitName, bedNo, isCurrentlyAdmitted, ICUAdmitDate,
    occupants.name, age.year AS age_year, notesDiagnoses, notesSummary, study_arm, enrolled_on,
    cohort_list.name AS name_csv, remarks
FROM occupants JOIN note_lists USING (_id) JOIN cohort_list ON {_BED_JOIN_CONDITION}"""

COHORT_FEATURE_JOB = f"""{WITH}
SELECT _id, occupants.name, lastName, {FLAG_COLUMNS_SQL}, hospital_name, unit_name, bed_no, study_arm,
    enrolled_on, remarks
FROM occupants JOIN flags USING (_id) JOIN cohort_list ON {_BED_JOIN_CONDITION}"""

COHORT_MATCH_REPORT = f"""{WITH}, beds AS (
    SELECT hospital_name, unit_name, bed_no, count(*) AS listed FROM cohort_list GROUP BY ALL
), found AS (
    SELECT hospital_name, unit_name, bed_no, listed, count(_id) AS documents,
        bool_or(isCurrentlyAdmitted) AS occupied
    FROM beds LEFT JOIN docs ON {_BED_JOIN_CONDITION} GROUP BY ALL
)
SELECT * EXCLUDE (occupied), CASE
        WHEN hospital_name || unit_name || bed_no IS NULL THEN 'incomplete'
        WHEN occupied THEN 'admitted'
        WHEN documents > 0 THEN 'former'
        WHEN {_normalize_bed_key("hospital_name", "unit_name", "bed_no")} IN (
            SELECT {_normalize_bed_key("hospitalName", "unitName", "bedNo")} FROM occupants) THEN 'misspelled'
        ELSE 'unknown'
    END AS outcome
FROM found"""

COHORT_OCCUPANT_AT_ENROLMENT = rf"""{WITH}, listed AS (
    SELECT *, row_number() OVER () AS row_no,
        IF(regexp_full_match(enrolled_on, '\d{{4}}-\d\d-\d\d'), try_cast(enrolled_on AS DATE), NULL)
            AS day
    FROM cohort_list
)
SELECT hospital_name, unit_name, bed_no, study_arm, enrolled_on,
    first(_id ORDER BY ICUAdmitDate DESC, _id) AS _id, count(docs._id) AS candidates
FROM listed LEFT JOIN docs ON {_BED_JOIN_CONDITION} AND ICUAdmitDate::DATE <= day
    AND coalesce(ICUDischargeDate::DATE, DATE '9999-12-31') >= day
GROUP BY row_no, hospital_name, unit_name, bed_no, study_arm, enrolled_on"""

STUDY_ARM_BALANCE = f"""{WITH}, members AS (
    SELECT *, count(*) OVER (PARTITION BY _id) AS arms
    FROM (SELECT DISTINCT study_arm, _id, age.year AS years
        FROM occupants JOIN cohort_list ON {_BED_JOIN_CONDITION})
)
SELECT study_arm, count(*) AS patients, count(*) FILTER (arms > 1) AS shared_patients,
    avg(years) AS mean_age,
    {", ".join(f"avg({column}::INT) AS {flag}_share" for flag, column in FLAGS.items())}
FROM members JOIN flags USING (_id) GROUP BY study_arm"""
