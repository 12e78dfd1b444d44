WITH steps AS (
    SELECT plant_code, machine_no, sensor_type,
        lag(ts) OVER (PARTITION BY plant_code, machine_no, sensor_type ORDER BY ts) AS gap_start,
        ts AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM (SELECT DISTINCT plant_code, machine_no, sensor_type, ts FROM stored_readings WHERE ts IS NOT NULL)
),
rates AS (
    SELECT plant_code, machine_no, sensor_type, list(step ORDER BY step)[(count(*) + 1) // 2] AS usual
    FROM steps WHERE step IS NOT NULL GROUP BY ALL
)
SELECT plant_code, machine_no, sensor_type, gap_start, gap_end, step / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM steps JOIN rates USING (plant_code, machine_no, sensor_type)
WHERE step > 3 * usual
