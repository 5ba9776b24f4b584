"""DuckDB statements of the queries in :mod:`wardflow.jobs.trends`."""

from wardflow.jobs.shared_sql import WITH, hours_between

_STAY_TIME_WINDOW = "(PARTITION BY cpmrn, encounter ORDER BY vitalTimestamp)"

STAY_VITALS_SUMMARY = f"""{WITH}, once AS (
    SELECT cpmrn, encounter, vitalTimestamp, HR, RR, bool_or(isDischarged IS NOT TRUE) AS is_open
    FROM keyed GROUP BY ALL
)
SELECT cpmrn, encounter, count(*) AS readings, min(vitalTimestamp) AS first_time,
    max(vitalTimestamp) AS last_time, min(HR) AS min_hr, avg(HR) AS mean_hr, max(HR) AS max_hr,
    min(RR) AS min_rr, avg(RR) AS mean_rr, max(RR) AS max_rr, bool_or(is_open) AS is_open
FROM once GROUP BY cpmrn, encounter"""

HOURLY_VITALS = f"""{WITH}, hours AS (
    SELECT cpmrn, encounter, date_trunc('hour', vitalTimestamp) AS hour, count(*) AS readings,
        avg(HR) AS HR, avg(RR) AS RR
    FROM dated GROUP BY ALL
)
SELECT cpmrn, encounter, hour + to_hours(age) AS hour_start,
    max(IF(age = 0, readings, 0)) AS readings, arg_min(HR, age) AS HR, arg_min(RR, age) AS RR
FROM (SELECT *, unnest(range(7)) AS age FROM hours) GROUP BY ALL"""

ROLLING_VITALS = f"""{WITH}, recent AS (
    SELECT *, count(*) OVER last_day AS readings_24h, avg(HR) OVER last_day AS mean_hr_24h,
        avg(RR) OVER last_day AS mean_rr_24h
    FROM dated
    WINDOW last_day AS (
        PARTITION BY cpmrn, encounter ORDER BY epoch_us(vitalTimestamp)
        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
)
SELECT cpmrn, encounter, vitalTimestamp, avg(HR) AS HR, avg(RR) AS RR,
    lag(avg(HR)) OVER {_STAY_TIME_WINDOW} AS previous_hr, lag(avg(RR)) OVER {_STAY_TIME_WINDOW} AS previous_rr,
    any_value(readings_24h) AS readings_24h, any_value(mean_hr_24h) AS mean_hr_24h,
    any_value(mean_rr_24h) AS mean_rr_24h
FROM recent GROUP BY cpmrn, encounter, vitalTimestamp"""

FAST_BREATHING_EPISODES = f"""{WITH}, peaks AS (
    SELECT cpmrn, encounter, vitalTimestamp, max(RR) AS peak
    FROM dated WHERE RR IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, (peak > 24 AND lag(peak) OVER {_STAY_TIME_WINDOW} > 24
        AND vitalTimestamp <= lag(vitalTimestamp) OVER {_STAY_TIME_WINDOW} + INTERVAL 8 HOUR) IS NOT TRUE
        AS begins
    FROM peaks
), numbered AS (
    SELECT *, sum(begins::INT) OVER {_STAY_TIME_WINDOW} AS episode FROM marked
)
SELECT cpmrn, encounter, min(vitalTimestamp) AS start_time, max(vitalTimestamp) AS end_time,
    count(*) AS points, max(peak) AS peak_rr
FROM numbered GROUP BY cpmrn, encounter, episode HAVING count(*) >= 2"""

CHARTING_GAPS = f"""{WITH}, pairs AS (
    SELECT cpmrn, encounter, lag(vitalTimestamp) OVER {_STAY_TIME_WINDOW} AS gap_start,
        vitalTimestamp AS gap_end
    FROM dated
)
SELECT *, {hours_between("gap_start", "gap_end")} AS gap_hours FROM pairs WHERE gap_hours > 12"""

BED_MOVES = f"""{WITH}, beds AS (
    SELECT cpmrn, encounter, vitalTimestamp, min([hospitalName, unitName, bedNo]) AS bed
    FROM dated WHERE hospitalName || unitName || bedNo IS NOT NULL GROUP BY ALL
)
SELECT cpmrn, encounter, vitalTimestamp AS moved_at,
    earlier[1] AS from_hospital, earlier[2] AS from_unit, earlier[3] AS from_bed,
    bed[1] AS to_hospital, bed[2] AS to_unit, bed[3] AS to_bed
FROM (SELECT *, lag(bed) OVER {_STAY_TIME_WINDOW} AS earlier FROM beds) WHERE bed != earlier"""
