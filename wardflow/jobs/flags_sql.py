"""DuckDB statements of the queries in :mod:`wardflow.jobs.flags`."""

from wardflow.jobs.shared_sql import FLAG_COLUMNS_SQL, WITH
from wardflow.operators.distress import FEATURE_COLUMNS, FLAG_COLUMNS, FLAGS

ADMITTED_DISTRESS_FLAGS = f"""{WITH}
SELECT _id, hospitalName, unitName, bedNo, {FLAG_COLUMNS_SQL} FROM admitted JOIN flags USING (_id)"""

FEATURE_TABLE = f"""{WITH}
SELECT * REPLACE ([
    IF(entry IS NULL, NULL, {{
        timestamp: timezone('UTC', entry.timestamp), isVerified: entry.isVerified,
        daysHR: entry.daysHR, daysRR: entry.daysRR}})
    FOR entry IN vitals] AS vitals)
FROM (
    SELECT {", ".join(f"{name} AS {name.replace('.', '_')}" for name in FEATURE_COLUMNS)}
    FROM docs JOIN flags USING (_id))"""

FLAG_DIAGNOSIS = f"{WITH} SELECT _id, isRelevantDiagnose FROM flags"

FLAG_SYMPTOMS = f"{WITH} SELECT _id, isRelevantSymptoms FROM flags"

FLAG_HISTORY = f"{WITH} SELECT _id, isRelevantHistory FROM flags"

FLAG_ORDERS = f"{WITH} SELECT _id, isRelevantOrder FROM flags"

KEYWORD_MATCH = """
SELECT _id, bool_or(contains(lower(leaf.atom::VARCHAR), 'pneumonia')) AS matched
FROM patients, json_tree(to_json(patients)) AS leaf
GROUP BY _id"""

KEYWORD_RULE_FLAGS = f"""{WITH}, pairs AS (
    SELECT rule_name, target, unnest(keywords) AS keyword
    FROM (SELECT rule_name, keywords, unnest(targets) AS target FROM keyword_rules)
), found AS (
    SELECT DISTINCT _id, rule_name, true AS is_found FROM texts JOIN pairs USING (target)
    WHERE keyword != '' AND contains(lower(text), lower(keyword))
), asked AS (
    SELECT _id, unnest((SELECT list(rule_name) FROM keyword_rules)) AS rule_name FROM docs
)
SELECT _id, rule_name, is_found IS TRUE AS matched
FROM asked LEFT JOIN found USING (_id, rule_name)"""

UNLISTED_DIAGNOSES = f"""{WITH}, catalogue AS (
    SELECT lower(trim(text, ' ')) AS diagnosis FROM texts WHERE target = 'diagnoses'
    GROUP BY diagnosis HAVING count(DISTINCT _id) >= 2 AND diagnosis != ''
), mentions AS (
    SELECT _id, target, diagnosis FROM texts JOIN catalogue ON contains(lower(text), diagnosis)
)
SELECT _id, diagnosis FROM mentions
WHERE target IN ('notesDiagnoses', 'notesSummary', 'chiefComplaint', 'otherComplications')
EXCEPT SELECT _id, diagnosis FROM mentions WHERE target = 'diagnoses'
"""

PLUCK_FIELD = f"""{WITH}
SELECT _id, split_part(target, '.', 2) AS status,
    split_part(split_part(target, '.', 3), '[', 1) AS kind, place::INT AS position,
    text AS order_text
FROM searched WHERE flag = 'orders'"""

KEYWORD_EVIDENCE = f"""{WITH}
SELECT _id, flag, keyword, split_part(target, '[', 1) AS field, count(*)::INT AS hits,
    arg_min(text, place) AS first_text
FROM hits GROUP BY ALL"""

KEYWORD_MATCH_AUDIT = f"""{WITH}, starts AS (
    WITH RECURSIVE found AS (
        SELECT _id, flag, keyword, lower(text) AS lowered, strpos(lowered, keyword) AS start
        FROM hits
        UNION ALL
        SELECT * REPLACE (start + strpos(substr(lowered, start + 1), keyword) AS start)
        FROM found WHERE contains(substr(lowered, start + 1), keyword)
    )
    SELECT * FROM found
), occurrences AS (
    SELECT _id, flag, keyword,
        regexp_matches(left(lowered, start - 1), '[a-z]$')
            OR regexp_matches(substr(lowered, start + length(keyword)), '^[a-z]') AS embedded,
        regexp_matches(left(lowered, start - 1), '(^|[^a-z])(no|not|denies|without) $') AS negated,
        count(DISTINCT keyword) OVER (PARTITION BY _id, flag) = 1 AS sole
    FROM starts
)
SELECT flag, keyword, count(DISTINCT _id) AS patients,
    count(DISTINCT _id) FILTER (embedded) AS embedded_patients,
    count(DISTINCT _id) FILTER (negated) AS negated_patients,
    count(DISTINCT _id) FILTER (NOT embedded AND NOT negated) AS plain_patients,
    count(DISTINCT _id) FILTER (sole) AS sole_patients
FROM keywords LEFT JOIN occurrences USING (flag, keyword) GROUP BY flag, keyword"""

KEYWORD_NEAR_MISSES = rf"""{WITH}, words AS (
    SELECT DISTINCT _id, flag, unnest(regexp_extract_all(lower(text), '\pL+')) AS word
    FROM searched
), flagged AS (
    SELECT DISTINCT _id, flag, true AS is_flagged FROM hits
)
SELECT flag, keyword, word, distance::INT AS distance, count(*) AS patients,
    count(*) - count(is_flagged) AS unflagged_patients
FROM (
    SELECT *, levenshtein(regexp_replace(word, '[^a-z]', '?', 'g'), keyword) AS distance
    FROM words JOIN keywords USING (flag) LEFT JOIN flagged USING (_id, flag)
    WHERE regexp_full_match(keyword, '[a-z]{{6,}}') AND NOT contains(word, keyword))
WHERE distance <= 2 GROUP BY ALL"""

FREQUENT_ORDER_TEXTS = f"""{WITH}, counts AS (
    SELECT trim(lower(text), ' ') AS order_text, count(*) AS occurrences
    FROM searched WHERE flag = 'orders' AND order_text != '' GROUP BY ALL
)
SELECT order_text, occurrences,
    order_text IN (SELECT trim(lower(text), ' ') FROM hits WHERE flag = 'orders') AS matches_keyword
FROM counts QUALIFY occurrences * 200 >= sum(occurrences) OVER ()"""

FLAG_PREVALENCE = f"""{WITH}
SELECT ['unit', 'hospital', NULL, 'network'][grouping(hospitalName, unitName) + 1] AS level,
    hospitalName, unitName, count(*) AS patients,
    {", ".join(f"count(*) FILTER ({column}) AS with_{flag}" for flag, column in FLAGS.items())},
    count(*) FILTER ({" OR ".join(FLAG_COLUMNS)}) AS with_any
FROM admitted JOIN flags USING (_id) GROUP BY ROLLUP (hospitalName, unitName)"""

FLAG_COMBINATIONS = f"""{WITH}, rates AS (
    SELECT _id, avg(RR) AS rr FROM charted GROUP BY _id
)
SELECT {FLAG_COLUMNS_SQL}, count(*) AS patients, count(rr) AS measured_patients, avg(rr) AS mean_rr
FROM flags LEFT JOIN rates USING (_id) GROUP BY ALL"""

FLAG_ACCURACY = f"""{WITH}, outcomes AS (
    SELECT distress, unnest({list(FLAGS)}) AS flag, unnest([{FLAG_COLUMNS_SQL}]) AS is_set
    FROM flags JOIN case_reviews USING (_id)
)
SELECT flag,
    count(*) FILTER (is_set AND distress) AS true_positives,
    count(*) FILTER (is_set AND NOT distress) AS false_positives,
    count(*) FILTER (NOT is_set AND distress) AS false_negatives,
    count(*) FILTER (NOT is_set AND NOT distress) AS true_negatives,
    avg(is_set::INT) FILTER (distress) AS sensitivity,
    avg(1 - is_set::INT) FILTER (NOT distress) AS specificity
FROM (SELECT unnest({list(FLAGS)}) AS flag) LEFT JOIN outcomes USING (flag) GROUP BY flag"""

DISTRESS_WATCHLIST = f"""{WITH}, rates AS (
    SELECT _id, first(RR ORDER BY vitalTimestamp DESC, RR DESC) AS latest_rr
    FROM charted WHERE vitalTimestamp IS NOT NULL AND RR IS NOT NULL GROUP BY _id
), scored AS (
    SELECT *, {" + ".join(f"{column}::INT" for column in FLAG_COLUMNS)} AS flag_count
    FROM admitted JOIN flags USING (_id) LEFT JOIN rates USING (_id)
)
SELECT hospitalName, unitName,
    row_number() OVER (
        PARTITION BY hospitalName, unitName ORDER BY flag_count DESC, latest_rr DESC NULLS LAST, _id
    )::INT AS place,
    _id, bedNo, flag_count, latest_rr
FROM scored WHERE flag_count > 0 AND hospitalName || unitName IS NOT NULL QUALIFY place <= 3"""
