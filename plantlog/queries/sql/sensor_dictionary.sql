SELECT parameter_name, parameter_id, unit, count(DISTINCT (plant_code, machine_no)) AS machine_count,
    count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts,
    list_sort(list(DISTINCT sensor_type)) AS sensor_types
FROM stored_readings GROUP BY ALL
