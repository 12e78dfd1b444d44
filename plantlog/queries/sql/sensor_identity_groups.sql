WITH RECURSIVE pairs AS (
    SELECT DISTINCT plant_code, machine_no, parameter_id, parameter_name FROM stored_readings
),
reached AS (
    SELECT *, parameter_id AS origin FROM pairs
    UNION
    SELECT p.*, r.origin
    FROM reached r JOIN pairs p ON p.plant_code = r.plant_code AND p.machine_no = r.machine_no
    WHERE p.parameter_id = r.parameter_id OR (p.parameter_name = r.parameter_name AND p.parameter_name <> '-')
)
SELECT *, count(*) OVER (PARTITION BY plant_code, machine_no, group_id) AS group_size
FROM (SELECT * EXCLUDE (origin), min(origin) AS group_id FROM reached GROUP BY ALL)
