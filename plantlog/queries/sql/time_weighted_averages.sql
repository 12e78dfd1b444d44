WITH holds AS (
    SELECT *,
        least(
            lead(ts) OVER (PARTITION BY plant_code, machine_no, parameter_name, unit ORDER BY ts),
            ts + INTERVAL 30 MINUTE
        ) AS ends
    FROM sensor_points
),
hours AS (SELECT *, unnest([date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 1 HOUR]) AS hour_start FROM holds),
shares AS (
    SELECT *, (epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start))) / 1e6 AS held
    FROM hours
)
SELECT plant_code, machine_no, parameter_name, unit, hour_start,
    sum(held) AS held_seconds, sum(number * held) / sum(held) AS weighted_mean
FROM shares WHERE held > 0 GROUP BY ALL
