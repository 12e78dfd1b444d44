WITH marked AS (
    SELECT *,
        (state = lag(state) OVER machine AND ts <= lag(ts) OVER machine + INTERVAL 30 MINUTE) IS NOT TRUE AS starts,
        lead(ts) OVER machine <= ts + INTERVAL 30 MINUTE AS is_followed,
        CASE WHEN is_followed THEN lead(ts) OVER machine ELSE ts END AS ends,
        CASE WHEN is_followed THEN lead(state) OVER machine END AS successor
    FROM state_samples
    WINDOW machine AS (PARTITION BY plant_code, machine_no ORDER BY ts)
),
periods AS (SELECT *, sum(starts::INT) OVER (PARTITION BY plant_code, machine_no ORDER BY ts) AS period FROM marked)
SELECT plant_code, machine_no, min(ts) AS start_ts, max(ends) AS end_ts, state AS run_state,
    last(successor ORDER BY ts) AS next_state, count(*) AS sample_count
FROM periods GROUP BY plant_code, machine_no, period, state
