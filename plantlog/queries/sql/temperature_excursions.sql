WITH marked AS (
    SELECT *, bearing_temp < 75 OR (ts <= lag(ts) OVER machine + INTERVAL 30 MINUTE) IS NOT TRUE AS breaks
    FROM machine_points WHERE bearing_temp IS NOT NULL
    WINDOW machine AS (PARTITION BY plant_code, machine_no ORDER BY ts)
),
stretches AS (SELECT *, sum(breaks::INT) OVER (PARTITION BY plant_code, machine_no ORDER BY ts) AS stretch FROM marked),
hot AS (
    SELECT * FROM stretches
    QUALIFY max(bearing_temp) OVER (PARTITION BY plant_code, machine_no, stretch ORDER BY ts) > 80
),
episodes AS (
    SELECT plant_code, machine_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS point_count,
        max(bearing_temp) AS peak_value, first(ts ORDER BY bearing_temp DESC, ts) AS peak_ts
    FROM hot GROUP BY plant_code, machine_no, stretch
)
SELECT *, (
    SELECT coalesce(list_sort(list(DISTINCT event)), []) FROM event_windows WHERE peak_ts BETWEEN start_time AND end_time
) AS event_names
FROM episodes
