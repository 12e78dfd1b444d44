SELECT plant_code, machine_no, ts, parameter_name, count(*) AS reading_count,
    count(DISTINCT parameter_id) AS id_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT [value]) AS value_count
FROM stored_readings GROUP BY ALL HAVING count(*) > 1
