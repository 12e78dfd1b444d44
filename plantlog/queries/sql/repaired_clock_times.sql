WITH timed AS (
    SELECT *, abs(epoch(ts - file_start)) > 86400 AS is_reset
    FROM stored_readings JOIN file_starts USING (source_file) WHERE ts IS NOT NULL
),
shifts AS (
    SELECT source_file, hours_off, count(DISTINCT ts) AS kept_times, min(ts) AS first_kept, max(ts) AS last_kept
    FROM timed, range(-24, 27) AS candidates(hours_off)
    WHERE NOT is_reset AND ts + to_hours(hours_off) BETWEEN file_start AND file_start + INTERVAL 2 HOUR
    GROUP BY source_file, hours_off
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY kept_times DESC, hours_off <> 0, hours_off) = 1
),
resets AS (
    SELECT source_file, count(DISTINCT ts) AS reset_times, min(ts) AS first_reset, max(ts) AS last_reset
    FROM timed WHERE is_reset GROUP BY ALL
),
corrections AS (
    SELECT source_file, hours_off, first_reset, last_reset,
        coalesce(epoch(last_kept - first_kept), 0) + coalesce(epoch(last_reset - first_reset), 0) AS elapsed,
        coalesce(kept_times - 1, 0) + coalesce(reset_times - 1, 0) AS steps,
        last_kept + to_hours(hours_off) + to_seconds(greatest(round(elapsed / nullif(steps, 0)), 1)) AS resumes_at
    FROM shifts FULL JOIN resets USING (source_file)
)
SELECT timed.* EXCLUDE (file_start, is_reset), CASE WHEN is_reset THEN 'reset' ELSE 'shifted' END AS fault,
    CASE WHEN is_reset THEN coalesce(resumes_at, file_start) + (ts - first_reset)
        ELSE ts + to_hours(hours_off) END AS repaired_ts
FROM timed JOIN corrections USING (source_file)
WHERE CASE WHEN is_reset THEN last_reset <= first_reset + INTERVAL 2 HOUR ELSE hours_off <> 0 END
    AND repaired_ts BETWEEN file_start AND file_start + INTERVAL 2 HOUR
