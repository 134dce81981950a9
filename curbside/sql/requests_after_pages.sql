-- The stored table after the records of all pages.
SELECT
    unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude,
    first(received_at) OVER (PARTITION BY unique_key ORDER BY run_id NULLS FIRST, page_id, position) AS loaded_at
FROM (
    SELECT * EXCLUDE loaded_at, loaded_at AS received_at FROM service_requests
    UNION ALL BY NAME
    SELECT * FROM typed_records WHERE feed = 'pages' AND unique_key IS NOT NULL AND created_date IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC NULLS LAST, page_id DESC, position DESC) = 1
