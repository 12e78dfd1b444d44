SELECT source_file, parameter_id, parameter_name, unit, ts, a.value AS new_value,
    list(s.value ORDER BY s.value NULLS LAST) AS stored_values
FROM arrivals a JOIN stored_readings s USING (source_file, parameter_id, parameter_name, unit, ts)
GROUP BY ALL
HAVING bool_and(s.value IS DISTINCT FROM a.value)
