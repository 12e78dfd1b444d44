WITH cells AS (
    SELECT plant_code, machine_no, ts, parameter_name, count(*) > 1 AS clash,
        CASE WHEN count(*) = 1 THEN max(value_numeric) END AS cell
    FROM readings
    WHERE ts IS NOT NULL
        AND parameter_name IN ('ambient_temp', 'bearing_temp', 'motor_load', 'shaft_speed', 'vib_rms')
    GROUP BY ALL
)
SELECT plant_code, machine_no, ts,
    max(cell) FILTER (parameter_name = 'ambient_temp') AS ambient_temp,
    max(cell) FILTER (parameter_name = 'bearing_temp') AS bearing_temp,
    max(cell) FILTER (parameter_name = 'motor_load') AS motor_load,
    max(cell) FILTER (parameter_name = 'shaft_speed') AS shaft_speed,
    max(cell) FILTER (parameter_name = 'vib_rms') AS vib_rms,
    count(*) FILTER (clash)::INT AS clashes
FROM cells GROUP BY ALL
