"""DuckDB statements of the queries in :mod:`wardflow.jobs.labs`."""

from wardflow.jobs.shared_sql import WITH

FLAG_ABG = (
    f"{WITH} SELECT _id, pH, HCO3, isAbgAbnormal FROM lab_state JOIN flags USING (_id)"
)

FLAG_RBS = (
    f"{WITH} SELECT _id, rbs, isRbsAbnormal FROM lab_state JOIN flags USING (_id)"
)

FLAG_KETOSIS = f"{WITH} SELECT _id, isDiabeticKetosis FROM flags"

URINE_KETONES = f"""{WITH}
SELECT _id, has_ketones, ketone_text,
    (trim(lower(ketone_text), ' ') IN ('negative', 'nil', '0')) IS TRUE AS reads_negative
FROM lab_state"""

LAB_RULE_FLAGS = f"""{WITH}, limits AS (
    SELECT rule_name, label AS series_label, unnest(thresholds, recursive := true) FROM lab_rules
), breached AS (
    SELECT DISTINCT _id, rule_name, true AS is_breached
    FROM latest JOIN results USING (_id, report_position) JOIN limits USING (series_label, analyte)
    WHERE value < low OR value > high
), asked AS (
    SELECT _id, unnest((SELECT list(rule_name) FROM lab_rules)) AS rule_name FROM docs
)
SELECT _id, rule_name, is_breached IS TRUE AS abnormal
FROM asked LEFT JOIN breached USING (_id, rule_name)"""

LABS_BY_LABEL = f"""{WITH}
SELECT _id, report_position, label, reported_at FROM reports
WHERE label IN ('ABG', 'RBS') OR lower(label) = 'urine routine'"""

LATEST_LAB_REPORTS = f"""{WITH}
SELECT _id, label, report_position, reportedAt, latest.reports::INT AS reports,
    unordered AS has_unreadable_time
FROM latest WHERE NOT is_urine"""

LAB_VALUES = f"""{WITH}
SELECT _id, report_position, label, reported_at, analyte, value, unit
FROM results WHERE value IS NOT NULL"""

LAB_LABEL_COVERAGE = f"""{WITH}
SELECT label, analyte, count(*) AS results, count(DISTINCT _id) AS patients,
    count(value) AS numeric_results, count(*) - count(reported_at) AS undated_results,
    min(value) AS min_value, max(value) AS max_value
FROM results GROUP BY ALL"""

LAB_FLAGS_AT_READING = f"""{WITH}, known AS (
    SELECT _id, place, report_position, IF(label IN ('ABG', 'RBS'), label, 'urine') AS kind
    FROM charted JOIN reports USING (_id)
    WHERE reported_at <= vitalTimestamp
        AND (label IN ('ABG', 'RBS') OR lower(label) = 'urine routine')
    QUALIFY row_number() OVER (
        PARTITION BY _id, place, kind ORDER BY reported_at DESC, report_position) = 1
), outcomes AS (
    SELECT _id, place,
        bool_or(kind = 'ABG' AND (pH < 7.35 OR HCO3 < 20)) AS acidosis,
        bool_or(kind = 'RBS' AND rbs > 300) AS high_sugar,
        bool_or(kind = 'urine' AND ketones) AS has_ketones
    FROM known JOIN findings USING (_id, report_position) GROUP BY ALL
)
SELECT _id, place::INT AS entry_position, vitalTimestamp, HR, RR,
    acidosis IS TRUE AS isAbgAbnormal, high_sugar IS TRUE AS isRbsAbnormal,
    (high_sugar AND has_ketones) IS TRUE AS isDiabeticKetosis
FROM charted LEFT JOIN outcomes USING (_id, place) WHERE vitalTimestamp IS NOT NULL"""

VITALS_BEFORE_ABG = f"""{WITH}, gases AS (
    SELECT _id, report_position, reported_at, (pH < 7.35 OR HCO3 < 20) IS TRUE AS abnormal,
        CPMRN AS number, encounters AS visit
    FROM reports JOIN docs USING (_id) LEFT JOIN findings USING (_id, report_position)
    WHERE label = 'ABG' AND reported_at IS NOT NULL
)
SELECT _id, report_position, reported_at, abnormal, count(vitalTimestamp) AS readings,
    avg(HR) AS mean_hr, avg(RR) AS mean_rr
FROM gases LEFT JOIN dated ON cpmrn = number AND encounter = visit
    AND vitalTimestamp > reported_at - INTERVAL 6 HOUR AND vitalTimestamp <= reported_at
GROUP BY ALL"""
