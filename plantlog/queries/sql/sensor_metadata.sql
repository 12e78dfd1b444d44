SELECT DISTINCT parameter_name, parameter_id, unit FROM stored_readings ORDER BY ALL
