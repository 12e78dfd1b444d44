WITH framed AS (
    SELECT *, list({'at': ts, 'number': number}) OVER (
        PARTITION BY plant_code, machine_no, parameter_name, unit ORDER BY ts ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    ) AS frame
    FROM sensor_points
),
histories AS (SELECT *, [p.number FOR p IN frame IF p.at >= ts - INTERVAL 2 HOUR] AS history FROM framed)
SELECT plant_code, machine_no, parameter_name, unit, ts, number AS value_numeric,
    len(history)::INT AS history_count, list_avg(history) AS history_mean,
    (number - history_mean) / list_stddev_samp(history) AS z_score
FROM histories
WHERE len(history) >= 8 AND list_min(history) < list_max(history) AND abs(z_score) > 4.000001
