SELECT plant_code, machine_no, parameter_name, unit, window_start, count(*) AS number_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start
    FROM arrivals WHERE ts IS NOT NULL AND number IS NOT NULL
)
GROUP BY ALL
