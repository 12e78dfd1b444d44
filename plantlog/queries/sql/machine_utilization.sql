WITH steps AS (
    SELECT *, lead(ts) OVER machine AS until, lead(state) OVER machine AS next_state
    FROM state_samples
    WINDOW machine AS (PARTITION BY plant_code, machine_no ORDER BY ts)
    QUALIFY until <= ts + INTERVAL 30 MINUTE
),
pieces AS (
    SELECT *, ts::DATE + days_on AS usage_date,
        epoch(least(until, (usage_date + 1)::TIMESTAMP) - greatest(ts, usage_date::TIMESTAMP)) AS held
    FROM (SELECT *, unnest([0, 1]) AS days_on FROM steps)
)
SELECT plant_code, machine_no, usage_date,
    coalesce(sum(held) FILTER (state = 'IDLE'), 0) AS idle_seconds,
    coalesce(sum(held) FILTER (state = 'RUN'), 0) AS run_seconds,
    coalesce(sum(held) FILTER (state = 'STOP'), 0) AS stop_seconds,
    count(*) FILTER (state = 'STOP' AND next_state <> 'STOP' AND days_on = 0) AS start_count
FROM pieces WHERE held > 0 GROUP BY ALL
