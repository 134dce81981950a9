WITH sent AS (
    SELECT *, regexp_replace(value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS stripped
    FROM raw_requests
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (record_id, run_id, landed_at))))
),
typed AS (
    SELECT * FROM (SELECT record_id, COLUMNS(* EXCLUDE (record_id, run_id, received_at)) IS NULL FROM typed_raw)
    UNPIVOT (is_null FOR field_name IN (COLUMNS(* EXCLUDE record_id)))
)
SELECT
    run_id, field_name,
    count(*) AS records,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (stripped = '') AS blank_values,
    count(*) FILTER (stripped != '' AND stripped != value) AS padded_values,
    count(*) FILTER (stripped != '' AND is_null) AS unreadable_values,
    max(length(value))::INT AS max_length
FROM sent JOIN typed USING (record_id, field_name)
GROUP BY ALL
