WITH levels AS (
    SELECT seq, event, plant_code, machine_no, parameter_name, unit,
        (epoch_us(ts) - epoch_us(start_time)) // 600000000 * 10 AS offset_minutes, avg(number) AS level
    FROM sensor_points JOIN event_windows ON ts BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT seq, event, parameter_name, unit, offset_minutes, count(*) AS machine_count,
    min(level) AS low_value, median(level) AS median_value, max(level) AS high_value
FROM levels GROUP BY ALL
