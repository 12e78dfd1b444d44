WITH sound AS (
    SELECT request_id, list_sort(list(DISTINCT parameter_name)) AS sensor_names
    FROM answers GROUP BY request_id HAVING count(*) = count(DISTINCT (ts, parameter_name))
),
times AS (
    SELECT request_id, ts,
        list(parameter_name ORDER BY row_no) AS names, list(value_numeric ORDER BY row_no) AS numbers
    FROM answers GROUP BY ALL
)
SELECT request_id, ts, sensor_names,
    list_transform(sensor_names, lambda name: numbers[list_position(names, name)]) AS sensor_values
FROM times JOIN sound USING (request_id)
