WITH during AS (
    SELECT seq, event, plant_code, machine_no, parameter_name, unit, count(*) AS point_count,
        min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
        stddev_samp(number) AS stddev_value, arg_min(number, ts) AS opening_value, arg_max(number, ts) AS closing_value
    FROM sensor_points JOIN event_windows ON ts BETWEEN start_time AND end_time
    GROUP BY ALL
),
earlier AS (
    SELECT seq, plant_code, machine_no, parameter_name, unit, avg(number) AS baseline_mean
    FROM sensor_points JOIN event_windows ON ts >= start_time - INTERVAL 1 HOUR AND ts < start_time
    GROUP BY ALL
)
SELECT during.*, baseline_mean FROM during LEFT JOIN earlier USING (seq, plant_code, machine_no, parameter_name, unit)
