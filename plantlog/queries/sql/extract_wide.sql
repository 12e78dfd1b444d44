WITH endurance_start AS (
    SELECT * FROM readings
    WHERE plant_code = 'KVR' AND machine_no = '007'
        AND ts BETWEEN '2024-01-05 01:00:00' AND '2024-01-05 05:00:00'
        AND parameter_name IN ('bearing_temp', 'shaft_speed', 'vib_rms')
        AND source_file IN (SELECT source_file FROM load_ledger WHERE event = 'endurance_run')
    ORDER BY ts, parameter_name, parameter_id, source_file, unit, value
    LIMIT 1000
)
SELECT ts,
    max(value_numeric) FILTER (parameter_name = 'bearing_temp') AS bearing_temp,
    max(value_numeric) FILTER (parameter_name = 'shaft_speed') AS shaft_speed,
    max(value_numeric) FILTER (parameter_name = 'vib_rms') AS vib_rms
FROM endurance_start GROUP BY ts ORDER BY ts
