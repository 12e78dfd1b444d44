SELECT plant_code, machine_no, ts, parameter_id, parameter_name, unit, value_numeric FROM readings
