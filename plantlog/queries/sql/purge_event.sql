WITH files AS (
    SELECT source_file, count(*) - 1 AS marks_left,
        (SELECT count(*) FROM stored_readings r WHERE r.source_file = l.source_file) AS size
    FROM load_ledger l GROUP BY source_file HAVING bool_or(event = 'summer_campaign')
)
SELECT source_file,
    CASE WHEN marks_left = 0 THEN size ELSE 0 END AS readings_removed,
    CASE WHEN marks_left = 0 THEN 0 ELSE size END AS readings_left,
    marks_left
FROM files
