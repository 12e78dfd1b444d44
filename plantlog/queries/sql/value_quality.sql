SELECT ['sensor', 'machine', 'plant', 'fleet'][bit_count(grouping(plant_code, machine_no, parameter_name)) + 1] AS grain,
    plant_code, machine_no, parameter_name, count(*) AS reading_count,
    count(*) FILTER (value IS NULL) AS null_values,
    count(number) AS finite_values,
    count(value_numeric) - count(number) AS special_values,
    count(value) - count(value_numeric) AS text_values,
    count(*) FILTER (ts IS NULL) AS null_times
FROM readings GROUP BY ROLLUP (plant_code, machine_no, parameter_name)
