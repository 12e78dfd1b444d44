SELECT plant_code, machine_no, parameter_name, unit, max(ts) AS latest_ts,
    first(value ORDER BY ts DESC, value DESC NULLS LAST) AS latest_value,
    max(ts) FILTER (number IS NOT NULL) AS number_ts,
    first(number ORDER BY ts DESC, number DESC) FILTER (number IS NOT NULL) AS latest_number
FROM arrivals WHERE ts IS NOT NULL GROUP BY ALL
