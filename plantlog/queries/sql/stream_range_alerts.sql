WITH ranges AS (
    SELECT plant_code, machine_no, parameter_name, unit, min(number) AS known_low, max(number) AS known_high
    FROM readings GROUP BY ALL HAVING count(number) >= 20
),
alerts AS (
    SELECT DISTINCT plant_code, machine_no, parameter_name, unit, ts, value_numeric, known_low, known_high
    FROM arrivals JOIN ranges USING (plant_code, machine_no, parameter_name, unit)
    WHERE ts IS NOT NULL AND number NOT BETWEEN known_low AND known_high
)
SELECT *, (
    SELECT coalesce(list_sort(list(DISTINCT event)), []) FROM event_windows WHERE ts BETWEEN start_time AND end_time
) AS event_names
FROM alerts
