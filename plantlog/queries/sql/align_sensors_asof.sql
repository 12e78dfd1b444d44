SELECT plant_code, machine_no, ts, vib_rms,
    last_value(p.shaft_speed IGNORE NULLS) OVER recent AS shaft_speed,
    max(ts) FILTER (p.shaft_speed IS NOT NULL) OVER recent AS speed_ts,
    last_value(p.bearing_temp IGNORE NULLS) OVER recent AS bearing_temp,
    max(ts) FILTER (p.bearing_temp IS NOT NULL) OVER recent AS temp_ts
FROM machine_points p
WINDOW recent AS (PARTITION BY plant_code, machine_no ORDER BY ts RANGE INTERVAL 15 MINUTE PRECEDING)
QUALIFY vib_rms IS NOT NULL
