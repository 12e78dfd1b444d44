WITH together AS (
    SELECT * EXCLUDE (is_stored), bool_or(is_stored) AS was_stored FROM all_readings GROUP BY ALL
)
SELECT plant_code, machine_no, parameter_name, unit, date_trunc('hour', ts) AS hour_start,
    count(*) AS reading_count, count(number) AS number_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    CASE WHEN bool_or(was_stored) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM together WHERE ts IS NOT NULL
GROUP BY ALL HAVING NOT bool_and(was_stored)
