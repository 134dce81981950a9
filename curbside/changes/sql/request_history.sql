SELECT
    unique_key, (row_number() OVER in_order)::INT AS version,
    created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude,
    run_id, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM request_versions
WHERE content IS DISTINCT FROM previous
WINDOW in_order AS (PARTITION BY unique_key ORDER BY run_id NULLS FIRST)
