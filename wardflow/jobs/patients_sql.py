"""DuckDB statements of the queries in :mod:`wardflow.jobs.patients`."""

from wardflow.jobs.shared_sql import FLAG_COLUMNS_SQL, WITH

_REGISTER_COLUMNS = """_id, CPMRN, encounters, hospitalName, unitName, bedNo, isCurrentlyAdmitted,
    ICUAdmitDate, name, lastName"""
_BED_FILTER = (
    "hospitalName = 'Quorvane Central' AND unitName = 'MICU 1' AND bedNo = '01'"
)

SCAN_PATIENTS = f"""{WITH}
SELECT {_REGISTER_COLUMNS}, len(vitals)::INT AS vitals_entries, len(documents)::INT AS lab_reports,
    len(notes.finalNotes)::INT AS final_notes
FROM docs"""

ADMITTED_PATIENTS = f"{WITH} SELECT {_REGISTER_COLUMNS} FROM admitted"

LOOKUP_BY_BED = f"{WITH} SELECT {_REGISTER_COLUMNS} FROM occupants WHERE {_BED_FILTER}"

BED_FEATURES = f"""{WITH}
SELECT _id, name, lastName, notesDiagnoses, notesSummary, {FLAG_COLUMNS_SQL}
FROM occupants JOIN note_lists USING (_id) JOIN flags USING (_id) WHERE {_BED_FILTER}"""

BED_OCCUPANTS = f"""{WITH}, claims AS (
    SELECT hospitalName, unitName, bedNo, count(*) AS documents,
        count(*) FILTER (isCurrentlyAdmitted) AS admitted_documents
    FROM docs GROUP BY hospitalName, unitName, bedNo
)
SELECT hospitalName, unitName, bedNo, _id, CPMRN, isCurrentlyAdmitted, ICUAdmitDate,
    claims.documents, admitted_documents
FROM occupants JOIN claims USING (hospitalName, unitName, bedNo)"""

ADMITTED_BASE_TABLE = f"""{WITH}
SELECT _id, CPMRN, encounters, hospitalName, unitName, bedNo, ICUAdmitDate, name, lastName,
    age.year AS age_year, notesDiagnoses, notesSummary
FROM admitted JOIN note_lists USING (_id)"""

ADD_BED_PATIENT = f"""{WITH}, chosen AS (
    SELECT _id, false AS added FROM admitted
    UNION ALL SELECT _id, true FROM occupants WHERE {_BED_FILTER}
)
SELECT _id, CPMRN, encounters, hospitalName, unitName, bedNo, ICUAdmitDate, name, lastName,
    age.year AS age_year, notesDiagnoses, notesSummary, added
FROM chosen JOIN docs USING (_id) JOIN note_lists USING (_id)"""

EXPORT_BASE = f"""{WITH}
SELECT {_REGISTER_COLUMNS}, age.year AS age_year, notesDiagnoses, notesSummary
FROM docs JOIN note_lists USING (_id)"""

DAILY_CENSUS = f"""{WITH}, spans AS (
    SELECT *, coalesce(
        ICUDischargeDate,
        IF(isCurrentlyAdmitted, (SELECT max(ICUAdmitDate) FROM docs), NULL)) AS span_end
    FROM docs
), days AS (
    SELECT *, unnest(generate_series(ICUAdmitDate::DATE, span_end::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM spans WHERE span_end >= ICUAdmitDate
), seen AS (
    SELECT DISTINCT _id, vitalTimestamp::DATE AS day, true AS was_seen FROM charted
)
SELECT hospitalName, unitName, day, count(*) AS present,
    count(*) FILTER (ICUAdmitDate::DATE = day) AS admissions,
    count(*) FILTER (ICUDischargeDate::DATE = day) AS discharges,
    count(was_seen) AS monitored
FROM days LEFT JOIN seen USING (_id, day) GROUP BY hospitalName, unitName, day"""

LINK_PATIENT_RECORDS = """
WITH RECURSIVE links AS (
    SELECT a._id AS source, b._id AS target
    FROM patients a JOIN patients b USING (CPMRN) WHERE CPMRN NOT IN ('', 'CP-UNREGISTERED')
    UNION
    SELECT a._id, b._id FROM patients a JOIN patients b USING (hospitalName, MRN)
    WHERE hospitalName != '' AND MRN != ''
), reached AS (
    SELECT _id, _id AS other FROM patients
    UNION
    SELECT _id, target FROM reached JOIN links ON source = other
), people AS (
    SELECT _id, min(other) AS person_id FROM reached GROUP BY _id
)
SELECT _id, person_id, count(*) OVER (PARTITION BY person_id) AS documents,
    row_number() OVER (PARTITION BY person_id ORDER BY ICUAdmitDate NULLS LAST, _id) AS visit_no
FROM people JOIN patients USING (_id)"""
