WITH steps AS (
    SELECT *, energy_total - lag(energy_total) OVER machine AS change
    FROM machine_points WHERE energy_total IS NOT NULL
    WINDOW machine AS (PARTITION BY plant_code, machine_no ORDER BY ts)
    QUALIFY ts <= lag(ts) OVER machine + INTERVAL 30 MINUTE
)
SELECT plant_code, machine_no, ts::DATE AS usage_date, count(*) AS step_count,
    count(*) FILTER (change < 0) AS drop_count, sum(greatest(change, 0)) AS energy_used
FROM steps GROUP BY ALL
