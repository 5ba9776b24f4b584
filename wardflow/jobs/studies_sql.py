"""DuckDB statements of the queries in :mod:`wardflow.jobs.studies`."""

from wardflow.jobs.cohorts_sql import COHORT_OCCUPANT_AT_ENROLMENT
from wardflow.jobs.shared_sql import WITH

STUDY_OUTCOMES = f"""{WITH}, participants AS (
    SELECT CPMRN AS cpmrn, encounters AS encounter, study_arm, min(enrolled_on)::DATE AS enrolled
    FROM ({COHORT_OCCUPANT_AT_ENROLMENT}) JOIN docs USING (_id)
    WHERE CPMRN != 'CP-UNREGISTERED' AND encounters IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT study_arm, measure,
        avg(IF(measure = 'HR', HR, RR)) FILTER (vitalTimestamp::DATE < enrolled) AS earlier,
        avg(IF(measure = 'HR', HR, RR)) FILTER (vitalTimestamp::DATE > enrolled) AS later
    FROM (SELECT *, unnest(['HR', 'RR']) AS measure FROM participants)
    LEFT JOIN (SELECT DISTINCT cpmrn, encounter, vitalTimestamp, HR, RR FROM dated)
        USING (cpmrn, encounter)
    GROUP BY cpmrn, encounter, study_arm, measure
)
SELECT study_arm, measure, count(*) AS participants, count(later - earlier) AS paired,
    avg(earlier) FILTER (later IS NOT NULL) AS mean_before,
    avg(later) FILTER (earlier IS NOT NULL) AS mean_after,
    stddev_samp(later - earlier) / sqrt(paired) AS change_se
FROM means GROUP BY study_arm, measure"""
