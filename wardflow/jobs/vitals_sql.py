"""DuckDB statements of the queries in :mod:`wardflow.jobs.vitals`."""

from wardflow.jobs.shared_sql import (
    DOCUMENT_PRIORITY_ORDER,
    FLAG_COLUMNS_SQL,
    WITH,
    hours_between,
    same_reading_condition,
)

_WITH = f"""{WITH}, snapshot_stays AS (
    SELECT cpmrn, encounter, count(*) AS snapshot_rows
    FROM fetched WHERE cpmrn || encounter IS NOT NULL GROUP BY ALL
), stored_stays AS (
    SELECT cpmrn, encounter, count(*) AS history_rows,
        count(*) FILTER (isDischarged) AS discharged_rows
    FROM keyed GROUP BY ALL
), admitted_stays AS (
    SELECT CPMRN AS cpmrn, encounters AS encounter, count(*) AS admitted_documents
    FROM admitted GROUP BY ALL
), added AS (
    SELECT fetched.* REPLACE (chosen IS TRUE AS isChosenForExperiment)
    FROM fetched LEFT JOIN latest_flags USING (cpmrn, encounter)
        ANTI JOIN keyed ON {same_reading_condition("fetched", "keyed")}
    WHERE fetched.cpmrn || fetched.encounter IS NOT NULL
)"""

_ENTRIES = f"{WITH} SELECT * EXCLUDE (_id, isCurrentlyAdmitted, place) FROM entries"

EXPLODE_VITALS = _ENTRIES

VERIFIED_VITALS = f"{_ENTRIES} WHERE isVerified"

MEASURED_VITALS = f"{_ENTRIES} WHERE HR IS NOT NULL OR RR IS NOT NULL"

EXTRACT_VITALS = f"{WITH} SELECT * FROM fetched"

VITALS_FUNNEL = f"""{WITH}, classed AS (
    SELECT _id, CASE
            WHEN isVerified IS NOT TRUE THEN 'unverified'
            WHEN HR IS NULL AND RR IS NULL THEN 'unmeasured'
            WHEN cpmrn IS NULL OR encounter IS NULL THEN 'keyless'
            ELSE 'kept'
        END AS class
    FROM entries
)
SELECT hospitalName, count(DISTINCT _id) AS patients, count(class) AS entries,
    count(*) FILTER (class = 'unverified') AS unverified,
    count(*) FILTER (class = 'unmeasured') AS unmeasured,
    count(*) FILTER (class = 'keyless') AS keyless,
    count(*) FILTER (class = 'kept') AS kept,
    count(DISTINCT _id) - count(DISTINCT _id) FILTER (class = 'kept') AS patients_without_readings
FROM admitted LEFT JOIN classed USING (_id) GROUP BY hospitalName"""

CONFORM_HISTORY = f"""{WITH}
SELECT * REPLACE (
    isChosenForExperiment IS TRUE AS isChosenForExperiment, isDischarged IS TRUE AS isDischarged)
FROM history"""

WRITE_HISTORY = CONFORM_HISTORY

DISTINCT_STAYS = f"{WITH} SELECT DISTINCT cpmrn, encounter FROM keyed"

DEPARTED_STAYS = f"""{WITH}
SELECT cpmrn, encounter FROM keyed EXCEPT SELECT cpmrn, encounter FROM fetched"""

MARK_DISCHARGED = f"""{_WITH}
SELECT keyed.* REPLACE (isDischarged OR snapshot_rows IS NULL AS isDischarged)
FROM keyed LEFT JOIN snapshot_stays USING (cpmrn, encounter)"""

CARRY_FLAG = f"""{WITH}
SELECT fetched.* REPLACE (chosen IS TRUE AS isChosenForExperiment)
FROM fetched LEFT JOIN latest_flags USING (cpmrn, encounter)"""

NEW_READINGS = f"{_WITH} SELECT * FROM added"

APPEND_READINGS = f"{_WITH} SELECT * FROM history UNION ALL SELECT * FROM added"

MERGE_VITALS = f"""{_WITH}
SELECT keyed.* REPLACE (
    isChosenForExperiment IS TRUE AS isChosenForExperiment,
    isDischarged IS TRUE OR (snapshot_rows IS NULL AND EXISTS (FROM admitted)) AS isDischarged)
FROM keyed LEFT JOIN snapshot_stays USING (cpmrn, encounter)
UNION ALL SELECT * FROM added"""

LIVE_VITALS_REFRESH = MERGE_VITALS

ENROL_COHORT = f"""{WITH}, enrolled AS (
    SELECT DISTINCT CPMRN AS cpmrn, encounters AS encounter, true AS is_enrolled
    FROM admitted JOIN cohort_list
        ON hospital_name = hospitalName AND unit_name = unitName AND bed_no = bedNo
)
SELECT history.* REPLACE (coalesce(is_enrolled, isChosenForExperiment) AS isChosenForExperiment)
FROM history LEFT JOIN enrolled USING (cpmrn, encounter)"""

COMPACT_HISTORY = f"""{WITH}
SELECT * REPLACE (
        bool_or(isChosenForExperiment IS TRUE) OVER reading AS isChosenForExperiment,
        bool_or(isDischarged IS TRUE) OVER reading AS isDischarged),
    count(*) OVER reading AS copies
FROM keyed
WINDOW reading AS (PARTITION BY cpmrn, encounter, vitalTimestamp, HR, RR)
QUALIFY row_number() OVER (
    reading ORDER BY hospitalName DESC NULLS LAST, unitName DESC NULLS LAST, bedNo DESC NULLS LAST,
        admissionTime DESC NULLS LAST) = 1"""

BACKFILL_HISTORY = f"""{_WITH}
SELECT charted.* EXCLUDE (_id, isCurrentlyAdmitted, place)
    REPLACE (chosen IS TRUE AS isChosenForExperiment, true AS isDischarged)
FROM charted LEFT JOIN latest_flags USING (cpmrn, encounter)
    ANTI JOIN admitted_stays USING (cpmrn, encounter)
    ANTI JOIN keyed ON {same_reading_condition("charted", "keyed")}
WHERE charted.cpmrn || charted.encounter IS NOT NULL"""

READMISSION_BASELINES = f"""{_WITH}
SELECT cpmrn, encounter, count(*) AS readings, min(vitalTimestamp) AS first_time,
    max(vitalTimestamp) AS last_time, avg(HR) AS mean_hr, avg(RR) AS mean_rr
FROM keyed ANTI JOIN admitted_stays USING (cpmrn, encounter)
WHERE cpmrn IN (SELECT cpmrn FROM admitted_stays WHERE encounter IS NOT NULL)
    AND cpmrn != 'CP-UNREGISTERED'
GROUP BY ALL"""

EXPERIMENT_EXTRACT = f"""{WITH}, stay_documents AS (
    SELECT CPMRN AS cpmrn, encounters AS encounter, _id FROM docs
    QUALIFY row_number() OVER (PARTITION BY CPMRN, encounters ORDER BY {DOCUMENT_PRIORITY_ORDER}) = 1
)
SELECT cpmrn, encounter, vitalTimestamp, HR, RR,
    {hours_between("admissionTime", "vitalTimestamp")} AS hours_since_admission, _id, {FLAG_COLUMNS_SQL}
FROM keyed LEFT JOIN stay_documents USING (cpmrn, encounter) LEFT JOIN flags USING (_id)
WHERE isChosenForExperiment"""

STAY_STATUS = f"""{_WITH}
SELECT cpmrn, encounter,
    CASE WHEN snapshot_rows IS NULL THEN 'departed' WHEN history_rows IS NULL THEN 'new'
        ELSE 'continuing' END AS status,
    coalesce(history_rows, 0) AS history_rows, coalesce(snapshot_rows, 0) AS snapshot_rows,
    IF(snapshot_rows IS NULL, history_rows - discharged_rows, 0) AS rows_to_mark
FROM stored_stays FULL JOIN snapshot_stays USING (cpmrn, encounter)"""

REFRESH_RUN_COUNTS = f"""{_WITH}, to_mark AS (
    SELECT * FROM keyed ANTI JOIN snapshot_stays USING (cpmrn, encounter)
    WHERE isDischarged IS NOT TRUE AND EXISTS (FROM admitted)
)
SELECT (SELECT count(*) FROM admitted) AS patients_read,
    (SELECT count(*) FROM fetched) AS snapshot_rows,
    (SELECT count(*) FROM history) AS history_rows,
    (SELECT count(*) FROM (FROM history UNION ALL FROM fetched) WHERE cpmrn || encounter IS NULL)
        AS keyless_rows,
    (SELECT count(*) FROM added) AS rows_added,
    (SELECT count(*) FROM to_mark) AS rows_discharged,
    (SELECT count(DISTINCT (cpmrn, encounter)) FROM to_mark) AS stays_discharged,
    (SELECT count(*) FROM (FROM keyed UNION ALL FROM added)) AS total_rows"""

STALE_READINGS = f"""{_WITH}
SELECT keyed.cpmrn, keyed.encounter, keyed.vitalTimestamp, keyed.HR, keyed.RR,
    IF(EXISTS (
        FROM fetched AS other WHERE other.cpmrn = keyed.cpmrn AND other.encounter = keyed.encounter
            AND other.vitalTimestamp = keyed.vitalTimestamp), 'corrected', 'withdrawn') AS reason
FROM keyed SEMI JOIN admitted_stays USING (cpmrn, encounter)
    ANTI JOIN fetched ON {same_reading_condition("fetched", "keyed")}"""

FALSE_DISCHARGES = f"""{_WITH}
SELECT cpmrn, encounter, IF(snapshot_rows IS NULL, 'no_readings', 'returned') AS reason,
    admitted_documents, history_rows, discharged_rows
FROM stored_stays JOIN admitted_stays USING (cpmrn, encounter)
    LEFT JOIN snapshot_stays USING (cpmrn, encounter)
WHERE snapshot_rows IS NULL OR discharged_rows > 0"""

LATEST_EXPERIMENT_FLAG = f"""{WITH}
SELECT cpmrn, encounter, max(vitalTimestamp) AS last_time,
    any_value(chosen) AS isChosenForExperiment,
    bool_or(keyed.isChosenForExperiment IS TRUE) AS ever_chosen,
    min(vitalTimestamp) FILTER (keyed.isChosenForExperiment) AS first_chosen_time
FROM keyed JOIN latest_flags USING (cpmrn, encounter) GROUP BY cpmrn, encounter"""

HISTORY_QUALITY_REPORT = f"""{WITH}, moments AS (
    SELECT hospitalName AS hospital, count(*) AS copies, count(DISTINCT (HR, RR)) AS pairs
    FROM dated GROUP BY hospitalName, cpmrn, encounter, vitalTimestamp
), clashes AS (
    SELECT hospital, sum(copies - pairs) AS repeats, count(*) FILTER (pairs > 1) AS conflicts
    FROM moments GROUP BY hospital
)
SELECT hospitalName, count(*) AS readings,
    count(*) FILTER (cpmrn || encounter IS NULL) AS keyless,
    count(*) FILTER (vitalTimestamp IS NULL) AS undated,
    count(*) FILTER (vitalTimestamp < admissionTime) AS before_admission,
    count(*) FILTER (isChosenForExperiment IS NULL OR isDischarged IS NULL) AS blank_flags,
    coalesce(any_value(repeats), 0)::BIGINT AS repeats,
    coalesce(any_value(conflicts), 0) AS conflicting_times
FROM history LEFT JOIN clashes ON hospital IS NOT DISTINCT FROM hospitalName
GROUP BY hospitalName"""
