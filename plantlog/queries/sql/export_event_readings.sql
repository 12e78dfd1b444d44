SELECT plant_code, machine_no, ts, parameter_id, parameter_name, unit, value, value_numeric, source_file
FROM readings
WHERE source_file IN (SELECT source_file FROM load_ledger WHERE event = 'summer_campaign')
