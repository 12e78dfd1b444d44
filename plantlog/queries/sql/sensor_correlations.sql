SELECT plant_code, machine_no, a.parameter_name AS name_a, a.unit AS unit_a, b.parameter_name AS name_b, b.unit AS unit_b,
    count(*) AS shared_count,
    CASE WHEN min(a.number) < max(a.number) AND min(b.number) < max(b.number) THEN corr(a.number, b.number) END AS correlation
FROM sensor_points a JOIN sensor_points b USING (plant_code, machine_no, ts)
WHERE [a.parameter_name, a.unit] < [b.parameter_name, b.unit]
GROUP BY ALL HAVING count(*) >= 10
