WITH all_readings AS NOT MATERIALIZED (
    SELECT *, CASE WHEN isfinite(value_numeric) THEN value_numeric END AS number
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(
                value,
                '[ \t-\r]*[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?|(?i:inf|infinity|nan))[ \t-\r]*'
            ) THEN coalesce(
                TRY_CAST(regexp_replace(value, '[_ \t-\r]', '', 'g') AS DOUBLE),
                CASE WHEN regexp_matches(value, '^[ \t-\r]*-') THEN '-inf' ELSE 'inf' END::DOUBLE
            ) END AS value_numeric
        FROM (
            SELECT *, true AS is_stored FROM stored_readings
            UNION ALL
            SELECT *, false FROM staged_readings
        )
    )
),
readings AS NOT MATERIALIZED (SELECT * EXCLUDE (is_stored) FROM all_readings WHERE is_stored),
arrivals AS (SELECT DISTINCT * EXCLUDE (is_stored) FROM all_readings WHERE NOT is_stored),
sensor_points AS (
    SELECT plant_code, machine_no, parameter_name, unit, ts, max(number) AS number
    FROM readings WHERE ts IS NOT NULL AND number IS NOT NULL GROUP BY ALL
),
machine_points AS (
    SELECT plant_code, machine_no, ts,
        max(number) FILTER (parameter_name = 'shaft_speed') AS shaft_speed,
        max(number) FILTER (parameter_name = 'motor_load') AS motor_load,
        max(number) FILTER (parameter_name = 'vib_rms') AS vib_rms,
        max(number) FILTER (parameter_name = 'bearing_temp') AS bearing_temp,
        max(number) FILTER (parameter_name = 'ambient_temp') AS ambient_temp,
        max(number) FILTER (parameter_name = 'energy_total') AS energy_total
    FROM sensor_points GROUP BY ALL
),
state_samples AS (
    SELECT plant_code, machine_no, ts, arg_min(value, list_position(['STOP', 'RUN', 'IDLE'], value)) AS state
    FROM stored_readings
    WHERE parameter_name = 'run_state' AND ts IS NOT NULL AND value IN ('STOP', 'RUN', 'IDLE')
    GROUP BY ALL
),
file_starts AS (
    SELECT source_file, try_strptime(
        stamp[1:4] || CASE WHEN stamp[5:6] >= '69' THEN '19' ELSE '20' END || stamp[5:12], '%d%m%Y%H%M%S'
    ) AS file_start
    FROM (
        SELECT DISTINCT source_file,
            regexp_extract(split_part(source_file, '/', -1), '^[A-Z]+#\d+(\d{10}[0-5]\d)_[^.]', 1) AS stamp
        FROM stored_readings
    )
    WHERE stamp <> '' AND file_start IS NOT NULL
),
answers AS (
    SELECT q.request_id,
        row_number() OVER (
            PARTITION BY q.request_id ORDER BY ts, parameter_name, parameter_id, source_file, unit, value
        ) AS row_no,
        ts, parameter_id, parameter_name, unit, value_numeric
    FROM extract_requests q JOIN readings r USING (plant_code, machine_no)
    WHERE (q.start_time IS NULL OR ts >= q.start_time)
        AND (q.end_time IS NULL OR ts <= q.end_time)
        AND (coalesce(len(q.sensor_names), 0) = 0 OR list_contains(q.sensor_names, parameter_name))
        AND (coalesce(q.event, '') = '' OR EXISTS (
            SELECT 1 FROM load_ledger l WHERE l.source_file = r.source_file AND l.event = q.event
        ))
    QUALIFY row_no <= coalesce(q.row_limit, 1000)
),
marked_ledger AS (
    SELECT source_file, first(source_zip ORDER BY mark_no NULLS FIRST) AS source_zip, event,
        first(start_time ORDER BY end_time DESC, mark_no NULLS FIRST) AS start_time, max(end_time) AS end_time
    FROM (SELECT * FROM load_ledger UNION ALL BY NAME SELECT * FROM staged_marks)
    GROUP BY source_file, event
)
