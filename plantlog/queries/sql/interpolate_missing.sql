WITH samples AS (
    SELECT plant_code, machine_no, parameter_name, unit, ts,
        CASE WHEN count(number) > 0 THEN {'ts': ts, 'number': max(number)} END AS point
    FROM readings WHERE ts IS NOT NULL GROUP BY plant_code, machine_no, parameter_name, unit, ts
),
holes AS (
    SELECT *, lag(point IGNORE NULLS) OVER sensor AS a, lead(point IGNORE NULLS) OVER sensor AS b
    FROM samples
    WINDOW sensor AS (PARTITION BY plant_code, machine_no, parameter_name, unit ORDER BY ts)
    QUALIFY point IS NULL AND coalesce(a, b) IS NOT NULL
)
SELECT plant_code, machine_no, parameter_name, unit, ts, a.ts AS previous_ts, b.ts AS next_ts,
    CASE WHEN ts <= a.ts + INTERVAL 30 MINUTE AND b.ts <= ts + INTERVAL 30 MINUTE THEN
        a.number + (b.number - a.number) * (epoch_us(ts) - epoch_us(a.ts)) / (epoch_us(b.ts) - epoch_us(a.ts))
    END AS filled_value
FROM holes
