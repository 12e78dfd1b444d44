SELECT split_part(split_part(source_file, '/', -1), '_', 1) AS prefix, *
FROM staged_readings
QUALIFY source_file = min(source_file) OVER (PARTITION BY prefix, parameter_id)
