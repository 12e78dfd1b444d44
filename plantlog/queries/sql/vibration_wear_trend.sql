WITH samples AS (
    SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMP '2024-01-01')) / 864e8 AS days
    FROM machine_points WHERE vib_rms IS NOT NULL AND shaft_speed IS NOT NULL AND ts >= '2024-01-01'
),
adjusted AS (
    SELECT *,
        days - regr_slope(days, shaft_speed) OVER machine * shaft_speed AS days_alone,
        shaft_speed - regr_slope(shaft_speed, days) OVER machine * days AS speed_alone
    FROM samples
    WINDOW machine AS (PARTITION BY plant_code, machine_no)
    QUALIFY count(*) OVER machine >= 30
        AND max(ts) OVER machine >= min(ts) OVER machine + INTERVAL 7 DAY
        AND min(shaft_speed) OVER machine < max(shaft_speed) OVER machine
        AND corr(days, shaft_speed) OVER machine ^ 2 < 0.99
),
fits AS (
    SELECT plant_code, machine_no, count(*) AS sample_count,
        regr_slope(vib_rms, days_alone) AS per_day, regr_slope(vib_rms, speed_alone) AS per_rpm,
        avg(vib_rms) - per_day * avg(days) - per_rpm * avg(shaft_speed) AS intercept
    FROM adjusted GROUP BY plant_code, machine_no
)
SELECT plant_code, machine_no, sample_count, intercept, per_day, per_rpm FROM fits
