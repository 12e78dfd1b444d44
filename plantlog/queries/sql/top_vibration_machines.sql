SELECT event, row_number() OVER (PARTITION BY event ORDER BY max(number) DESC, plant_code, machine_no)::INT AS place,
    plant_code, machine_no, max(number) AS peak_value, first(ts ORDER BY number DESC, ts) AS peak_ts
FROM readings JOIN load_ledger USING (source_file)
WHERE parameter_name = 'vib_rms' AND ts IS NOT NULL AND number IS NOT NULL
GROUP BY event, plant_code, machine_no
QUALIFY place <= 5
