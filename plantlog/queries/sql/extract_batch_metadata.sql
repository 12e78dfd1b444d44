SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY parameter_name, parameter_id, unit)::INT AS entry_no,
    parameter_name, parameter_id, unit
FROM (SELECT DISTINCT request_id, parameter_name, parameter_id, unit FROM answers)
