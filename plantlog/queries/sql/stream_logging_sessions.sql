WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY plant_code, machine_no ORDER BY ts) + INTERVAL 30 MINUTE AS starts
    FROM staged_readings WHERE ts IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY plant_code, machine_no ORDER BY ts) AS session FROM marked
)
SELECT plant_code, machine_no, min(ts) AS start_ts, max(ts) AS end_ts,
    count(DISTINCT ts) AS time_count, count(DISTINCT source_file) AS file_count
FROM sessions GROUP BY plant_code, machine_no, session
