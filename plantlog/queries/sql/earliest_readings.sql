SELECT plant_code, machine_no, ts, parameter_id, parameter_name, unit, value_numeric FROM readings
ORDER BY ts, parameter_name, parameter_id, source_file, unit, value
LIMIT 1000
