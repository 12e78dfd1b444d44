WITH taken AS (
    SELECT * FROM readings
    WHERE plant_code = 'KVR' AND machine_no = '007' AND ts >= '2024-01-01'
    ORDER BY ts, parameter_name, parameter_id, source_file, unit, value
    LIMIT 1000
),
cells AS (
    SELECT ts, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS parameter_name
    FROM (SELECT DISTINCT ts, (SELECT list_sort(list(DISTINCT parameter_name)) FROM taken) AS names FROM taken)
)
SELECT ts, column_no, parameter_name, value_numeric FROM cells LEFT JOIN taken USING (ts, parameter_name)
