SELECT source_file, file_start, count(*) AS reading_count,
    count(*) FILTER (ts < file_start) AS early_count,
    count(*) FILTER (ts > file_start + INTERVAL 2 HOUR) AS late_count,
    count(*) FILTER (ts IS NULL) AS null_times,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM stored_readings JOIN file_starts USING (source_file)
GROUP BY ALL HAVING early_count + late_count + null_times > 0
