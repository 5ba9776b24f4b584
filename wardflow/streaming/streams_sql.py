"""DuckDB reference SQL for the final results of the queries in :mod:`wardflow.streaming`."""

from wardflow.jobs.shared_sql import WITH, hours_between, same_reading_condition

_RUNS_SQL = "SELECT * REPLACE (timezone('UTC', run_at) AS run_at) FROM snapshot_runs"

_RUN_CTES = f"""applied AS (
    SELECT run_id, run_at, row_number() OVER in_order AS step,
        lag(run_at) OVER in_order AS previous_at
    FROM runs
    WHERE finished AND run_id IN (SELECT run_id FROM patient_snapshots WHERE isCurrentlyAdmitted)
    WINDOW in_order AS (ORDER BY run_at, run_id)
), delivered AS (
    SELECT step, CPMRN AS cpmrn, encounters AS encounter, hospitalName, unitName, bedNo,
        entry.daysHR AS HR, entry.daysRR AS RR, timezone('UTC', entry.timestamp) AS vitalTimestamp,
        timezone('UTC', ICUAdmitDate) AS admissionTime
    FROM (SELECT *, unnest(vitals) AS entry FROM patient_snapshots JOIN applied USING (run_id))
    WHERE isCurrentlyAdmitted AND CPMRN || encounters IS NOT NULL AND entry.isVerified
        AND coalesce(entry.daysHR, entry.daysRR) IS NOT NULL
), first_seen AS (
    SELECT * FROM delivered
    QUALIFY step = min(step) OVER (PARTITION BY cpmrn, encounter, vitalTimestamp, HR, RR)
), appended AS (
    SELECT * FROM first_seen ANTI JOIN keyed ON {same_reading_condition("first_seen", "keyed")}
), presence AS (
    SELECT cpmrn, encounter, list(DISTINCT step) AS steps FROM delivered GROUP BY ALL
)"""

_WITH_CLAUSE = f"{WITH}, runs AS ({_RUNS_SQL}), {_RUN_CTES}"

# Appended rows inherit the stay's latest flag, so that flag never changes from run to run.
_MERGED_HISTORY_SQL = """stored AS (
    SELECT 0 AS step, * FROM keyed
    UNION ALL
    SELECT appended.*, chosen, false FROM appended LEFT JOIN latest_flags USING (cpmrn, encounter)
)
SELECT stored.* EXCLUDE (step) REPLACE (
    isChosenForExperiment IS TRUE AS isChosenForExperiment,
    isDischarged IS TRUE
        OR NOT list_has_all(
            coalesce(steps, []), range(step + 1, (SELECT count(*) + 1 FROM applied)))
        AS isDischarged)
FROM stored LEFT JOIN presence USING (cpmrn, encounter)"""

LIVE_VITALS_STREAM = f"{_WITH_CLAUSE}, {_MERGED_HISTORY_SQL}"

STREAM_HISTORY_AS_OF = f"""{WITH}, runs AS (
    SELECT * FROM ({_RUNS_SQL}) WHERE run_at <= TIMESTAMP '2024-03-31 01:00:00'
), {_RUN_CTES}, {_MERGED_HISTORY_SQL}"""

STREAM_HISTORY_CHANGES = f"""
SELECT * EXCLUDE (weight), sum(weight)::BIGINT AS delta
FROM (
    SELECT *, 1 AS weight FROM ({LIVE_VITALS_STREAM})
    UNION ALL
    SELECT *, -1 FROM ({STREAM_HISTORY_AS_OF})
)
GROUP BY ALL HAVING sum(weight) != 0"""

STREAM_RUN_LOG = f"""{_WITH_CLAUSE}, counted AS (
    SELECT run_id, runs.run_at,
        CASE WHEN step IS NOT NULL THEN 'applied' WHEN finished THEN 'empty' ELSE 'unfinished' END
            AS status,
        (SELECT count(*) FROM patient_snapshots AS rows
            WHERE rows.run_id = applied.run_id AND isCurrentlyAdmitted) AS patients_read,
        (SELECT count(*) FROM delivered WHERE delivered.step = applied.step) AS readings,
        (SELECT count(*) FROM appended WHERE appended.step = applied.step) AS rows_added
    FROM runs LEFT JOIN applied USING (run_id)
)
SELECT *, ((SELECT count(*) FROM keyed) + sum(rows_added) OVER (ORDER BY run_at, run_id))::BIGINT
    AS total_rows
FROM counted"""

STREAM_STAY_EVENTS = f"""{_WITH_CLAUSE}, timeline AS (
    SELECT *, unnest((SELECT list(step) FROM applied)) AS step FROM presence
)
SELECT run_id, cpmrn, encounter, run_at, CASE
        WHEN NOT list_contains(steps, step) THEN 'departed'
        WHEN step = list_min(steps) THEN 'appeared'
        ELSE 'returned'
    END AS event
FROM timeline JOIN applied USING (step)
WHERE list_contains(steps, step) != list_contains(steps, step - 1)"""

STREAM_LATE_READINGS = f"""{_WITH_CLAUSE}
SELECT DISTINCT cpmrn, encounter, vitalTimestamp, HR, RR, run_id,
    {hours_between("vitalTimestamp", "run_at")} AS delay_hours
FROM first_seen JOIN applied USING (step) WHERE vitalTimestamp <= previous_at"""

STREAM_LATEST_VITALS = f"""{WITH}
SELECT cpmrn, encounter,
    first(HR ORDER BY vitalTimestamp DESC, HR DESC) FILTER (HR IS NOT NULL) AS HR,
    max(vitalTimestamp) FILTER (dated.HR IS NOT NULL) AS hr_time,
    first(RR ORDER BY vitalTimestamp DESC, RR DESC) FILTER (RR IS NOT NULL) AS RR,
    max(vitalTimestamp) FILTER (dated.RR IS NOT NULL) AS rr_time,
    count(*) AS readings
FROM dated GROUP BY cpmrn, encounter"""

STREAM_UNIT_WINDOWS = f"""{WITH}
SELECT hospitalName, unitName, time_bucket(INTERVAL 6 HOUR, vitalTimestamp) AS period_start,
    count(*) AS readings, count(*) FILTER (RR > 24) AS fast_readings, avg(HR) AS mean_hr,
    avg(RR) AS mean_rr
FROM history WHERE vitalTimestamp IS NOT NULL GROUP BY ALL"""
