SELECT plant_code, machine_no, ts, parameter_id, parameter_name, unit, value, source_file, event
FROM stored_readings LEFT JOIN load_ledger USING (source_file)
