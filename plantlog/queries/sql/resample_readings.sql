WITH reach AS (
    SELECT *, unnest(
        generate_series(time_bucket(INTERVAL 10 MINUTE, ts), ts + INTERVAL 30 MINUTE, INTERVAL 10 MINUTE)
    ) AS grid_ts
    FROM sensor_points
)
SELECT plant_code, machine_no, parameter_name, unit, grid_ts, arg_max(number, ts) AS held_value, max(ts) AS point_ts
FROM reach WHERE ts <= grid_ts AND grid_ts < ts + INTERVAL 30 MINUTE
GROUP BY ALL
