"""Common table expressions shared by the DuckDB reference queries.

The SQL is deliberately simple, with flat joins and unsliced windows, so that it is independent
of the Spark implementation that it validates. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from wardflow.operators.distress import FLAG_COLUMNS, KEYWORD_RULES
from wardflow.schemas import (
    ORDER_KINDS,
    ORDER_STATUSES,
    PATIENT_SCHEMA,
    TEXT,
    TEXT_ARRAY,
)

FLAG_COLUMNS_SQL = ", ".join(FLAG_COLUMNS)
DOCUMENT_PRIORITY_ORDER = (
    "isCurrentlyAdmitted IS TRUE DESC, ICUAdmitDate DESC NULLS LAST, _id"
)


def same_reading_condition(left: str, right: str) -> str:
    return f"""{left}.cpmrn = {right}.cpmrn AND {left}.encounter = {right}.encounter
        AND {left}.vitalTimestamp IS NOT DISTINCT FROM {right}.vitalTimestamp
        AND {left}.HR IS NOT DISTINCT FROM {right}.HR
        AND {left}.RR IS NOT DISTINCT FROM {right}.RR"""


def hours_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3600000000"


_TARGET_LIST_EXPRS = {
    **{
        field.name: f"[{field.name}]"
        for field in PATIENT_SCHEMA
        if field.dataType == TEXT
    },
    **{
        field.name: field.name
        for field in PATIENT_SCHEMA
        if field.dataType == TEXT_ARRAY
    },
    "notesDiagnoses": "notesDiagnoses",
    "notesSummary": "notesSummary",
    **{
        f"orders.{status}.{kind}[{key}]": f"[item.{key} FOR item IN orders.{status}.{kind}]"
        for status in ORDER_STATUSES
        for kind, key in ORDER_KINDS.items()
    },
}
_TARGET_LISTS = ", ".join(
    f"{{target: '{name}', items: {items}}}"
    for name, items in _TARGET_LIST_EXPRS.items()
)
_KEYWORD_RULE_VALUES = ", ".join(
    f"('{flag}', {list(rule.keywords)}, {list(rule.targets)})"
    for flag, rule in KEYWORD_RULES.items()
)

WITH = rf"""
WITH docs AS (
    SELECT * REPLACE (
        timezone('UTC', ICUAdmitDate) AS ICUAdmitDate,
        timezone('UTC', ICUDischargeDate) AS ICUDischargeDate)
    FROM patients
), admitted AS (
    SELECT * FROM docs WHERE isCurrentlyAdmitted
), occupants AS (
    SELECT * FROM docs WHERE hospitalName || unitName || bedNo IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hospitalName, unitName, bedNo ORDER BY {DOCUMENT_PRIORITY_ORDER}) = 1
), history AS (
    SELECT * REPLACE (
        timezone('UTC', vitalTimestamp) AS vitalTimestamp,
        timezone('UTC', admissionTime) AS admissionTime)
    FROM vitals_history
), keyed AS (
    SELECT * FROM history WHERE cpmrn IS NOT NULL AND encounter IS NOT NULL
), dated AS (
    SELECT * FROM keyed WHERE vitalTimestamp IS NOT NULL
), entries AS (
    SELECT _id, isCurrentlyAdmitted, place, CPMRN AS cpmrn, encounters AS encounter,
        hospitalName, unitName, bedNo, entry.daysHR AS HR, entry.daysRR AS RR,
        timezone('UTC', entry.timestamp) AS vitalTimestamp, ICUAdmitDate AS admissionTime,
        entry.isVerified AS isVerified
    FROM (SELECT *, unnest(vitals) AS entry, generate_subscripts(vitals, 1) AS place FROM docs)
    WHERE entry IS NOT NULL
), charted AS (
    SELECT * EXCLUDE (isVerified), false AS isChosenForExperiment, false AS isDischarged
    FROM entries WHERE isVerified AND (HR IS NOT NULL OR RR IS NOT NULL)
), fetched AS (
    SELECT * EXCLUDE (_id, isCurrentlyAdmitted, place) FROM charted WHERE isCurrentlyAdmitted
), latest_flags AS (
    SELECT cpmrn, encounter, isChosenForExperiment IS TRUE AS chosen FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY cpmrn, encounter ORDER BY vitalTimestamp DESC NULLS LAST, chosen DESC) = 1
), note_parts AS (
    SELECT _id, note_no, unnest(note.content[1].components) AS component,
        generate_subscripts(note.content[1].components, 1) AS part_no
    FROM (SELECT _id, unnest(notes.finalNotes) AS note,
            generate_subscripts(notes.finalNotes, 1) AS note_no FROM docs)
), note_lists AS (
    SELECT _id,
        coalesce(list(component.value ORDER BY note_no, part_no) FILTER (
            component.displayName = 'Diagnosis' AND component.value IS NOT NULL), []
        ) AS notesDiagnoses,
        coalesce(list(component.value ORDER BY note_no, part_no) FILTER (
            component.displayName = 'Summary' AND component.value IS NOT NULL), []
        ) AS notesSummary
    FROM docs LEFT JOIN note_parts USING (_id) GROUP BY _id
), texts AS (
    SELECT _id, list.target AS target, unnest(list.items) AS text,
        generate_subscripts(list.items, 1) AS place
    FROM (SELECT _id, unnest([{_TARGET_LISTS}]) AS list FROM docs JOIN note_lists USING (_id))
), searches (flag, keywords, targets) AS (
    VALUES {_KEYWORD_RULE_VALUES}
), keywords AS (
    SELECT flag, lower(unnest(keywords)) AS keyword FROM searches
), searched AS (
    SELECT * FROM texts JOIN (SELECT flag, unnest(targets) AS target FROM searches) USING (target)
), hits AS (
    SELECT * FROM searched JOIN keywords USING (flag) WHERE contains(lower(text), keyword)
), reports AS (
    SELECT _id, report_position::INT AS report_position, report.label AS label,
        report.reportedAt AS reportedAt, report.attributes AS attributes,
        CASE
            WHEN regexp_full_match(
                    reportedAt, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN timezone('UTC', try_cast(reportedAt AS TIMESTAMPTZ))
            WHEN regexp_full_match(reportedAt, '\d{{4}}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(reportedAt AS TIMESTAMP)
        END AS reported_at,
        reported_at IS NULL AND coalesce(reportedAt, '') != '' AS unreadable
    FROM (SELECT _id, unnest(docs.documents) AS report,
            generate_subscripts(docs.documents, 1) AS report_position FROM docs)
    WHERE report IS NOT NULL
), results AS (
    SELECT _id, report_position, label, reported_at, item.key AS analyte,
        item.value IS NOT NULL AS present, item.value.value AS written, item.value.unit AS unit,
        CASE WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(written) AS DOUBLE) END AS value
    FROM (SELECT *, unnest(map_entries(attributes)) AS item FROM reports)
), findings AS (
    SELECT _id, report_position,
        max(value) FILTER (analyte = 'pH') AS pH,
        max(value) FILTER (analyte = 'HCO3') AS HCO3,
        max(value) FILTER (analyte = 'rbs') AS rbs,
        bool_or(present) FILTER (analyte = 'urine ketones') AS ketones,
        max(written) FILTER (analyte = 'urine ketones') AS ketone_text
    FROM results GROUP BY ALL
), latest AS (
    SELECT *, count(*) OVER series AS reports, bool_or(unreadable) OVER series AS unordered
    FROM (
        SELECT *, false AS is_urine, label AS series_label FROM reports WHERE label IS NOT NULL
        UNION ALL
        SELECT *, true, NULL FROM reports WHERE lower(label) = 'urine routine')
    WINDOW series AS (PARTITION BY _id, is_urine, series_label)
    QUALIFY 1 = IF(unordered,
        row_number() OVER (series ORDER BY report_position),
        row_number() OVER (
            series ORDER BY coalesce(reported_at, TIMESTAMP '1900-01-01') DESC, report_position))
), lab_state AS (
    SELECT _id,
        max(pH) FILTER (series_label = 'ABG') AS pH,
        max(HCO3) FILTER (series_label = 'ABG') AS HCO3,
        max(rbs) FILTER (series_label = 'RBS') AS rbs,
        (bool_or(ketones) FILTER (is_urine)) IS TRUE AS has_ketones,
        max(ketone_text) FILTER (is_urine) AS ketone_text
    FROM docs LEFT JOIN (FROM latest JOIN findings USING (_id, report_position)) USING (_id)
    GROUP BY _id
), flags AS (
    SELECT _id,
        _id IN (SELECT _id FROM hits WHERE flag = 'diagnosis') AS isRelevantDiagnose,
        _id IN (SELECT _id FROM hits WHERE flag = 'symptoms') AS isRelevantSymptoms,
        _id IN (SELECT _id FROM hits WHERE flag = 'history') AS isRelevantHistory,
        _id IN (SELECT _id FROM hits WHERE flag = 'orders') AS isRelevantOrder,
        (pH < 7.35 OR HCO3 < 20) IS TRUE AS isAbgAbnormal,
        (rbs > 300) IS TRUE AS isRbsAbnormal,
        (rbs > 300 AND has_ketones) IS TRUE AS isDiabeticKetosis
    FROM lab_state
)"""
