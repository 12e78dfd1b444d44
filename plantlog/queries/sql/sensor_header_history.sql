WITH days AS (
    SELECT plant_code, machine_no, parameter_id, file_date, parameter_name, unit
    FROM stored_readings
    GROUP BY plant_code, machine_no, parameter_id, file_date, parameter_name, unit
    QUALIFY row_number() OVER (
        PARTITION BY plant_code, machine_no, parameter_id, file_date ORDER BY count(*) DESC, parameter_name, unit
    ) = 1
),
changes AS (
    SELECT *, row_number() OVER history AS day_no,
        count(*) OVER (PARTITION BY plant_code, machine_no, parameter_id) AS all_days
    FROM days
    WINDOW history AS (PARTITION BY plant_code, machine_no, parameter_id ORDER BY file_date)
    QUALIFY [parameter_name, unit] IS DISTINCT FROM lag([parameter_name, unit]) OVER history
)
SELECT plant_code, machine_no, parameter_id, row_number() OVER history::INT AS version_no, parameter_name, unit,
    file_date AS valid_from, lead(file_date) OVER history AS valid_to,
    coalesce(lead(day_no) OVER history, all_days + 1) - day_no AS day_count
FROM changes
WINDOW history AS (PARTITION BY plant_code, machine_no, parameter_id ORDER BY file_date)
