WITH entries AS (
    SELECT run_id, (generate_subscripts(event_list, 1) - 1)::INT AS seq, unnest(event_list) AS entry,
        '(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?' AS iso
    FROM ingest_requests
),
typed AS (
    SELECT run_id, seq, entry.event AS event, entry.description AS description,
        CASE WHEN regexp_full_match(entry.start_time, iso) THEN TRY_CAST(entry.start_time AS TIMESTAMP) END AS start_time,
        CASE WHEN regexp_full_match(entry.end_time, iso) THEN TRY_CAST(entry.end_time AS TIMESTAMP) END AS end_time
    FROM entries
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN event IS NULL THEN 'event' END,
        CASE WHEN description IS NULL THEN 'description' END,
        CASE WHEN start_time IS NULL THEN 'start_time' END,
        CASE WHEN end_time IS NULL THEN 'end_time' END
    ], lambda field: field IS NOT NULL) AS bad_fields
    FROM typed
)
SELECT *, bool_and(len(bad_fields) = 0) OVER (PARTITION BY run_id) AS list_ok FROM checked
