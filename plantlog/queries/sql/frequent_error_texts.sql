SELECT plant_code, row_number() OVER (PARTITION BY plant_code ORDER BY count(*) DESC, value)::INT AS place,
    value, count(*) AS approx_count, sum(count(*)) OVER (PARTITION BY plant_code)::BIGINT AS text_count
FROM readings WHERE value IS NOT NULL AND number IS NULL AND unit <> '-'
GROUP BY plant_code, value
QUALIFY place <= 10
