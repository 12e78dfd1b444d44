WITH marked AS (
    SELECT *, (number = lag(number) OVER sensor AND ts <= lag(ts) OVER sensor + INTERVAL 30 MINUTE) IS NOT TRUE AS starts
    FROM sensor_points
    WINDOW sensor AS (PARTITION BY plant_code, machine_no, parameter_name, unit ORDER BY ts)
),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY plant_code, machine_no, parameter_name, unit ORDER BY ts) AS run
    FROM marked
)
SELECT plant_code, machine_no, parameter_name, unit, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS point_count, number AS stuck_value
FROM runs WHERE number <> 0
GROUP BY plant_code, machine_no, parameter_name, unit, run, number
HAVING count(*) >= 6
