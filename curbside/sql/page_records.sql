-- The records of all pages, whole and with their twelve fields as text.
SELECT
    run_id, page_id, position, fetched_at, record,
    json_extract_string(record, '$.unique_key') AS unique_key,
    json_extract_string(record, '$.created_date') AS created_date,
    json_extract_string(record, '$.closed_date') AS closed_date,
    json_extract_string(record, '$.agency') AS agency,
    json_extract_string(record, '$.agency_name') AS agency_name,
    json_extract_string(record, '$.complaint_type') AS complaint_type,
    json_extract_string(record, '$.descriptor') AS descriptor,
    json_extract_string(record, '$.status') AS status,
    json_extract_string(record, '$.borough') AS borough,
    json_extract_string(record, '$.incident_zip') AS incident_zip,
    json_extract_string(record, '$.latitude') AS latitude,
    json_extract_string(record, '$.longitude') AS longitude
FROM (
    SELECT run_id, page_id, fetched_at, unnest(elements) AS record, generate_subscripts(elements, 1) - 1 AS position
    FROM page_lists
)
WHERE json_type(record) = 'OBJECT'
