-- The stored table after all staged runs.
SELECT
    unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude,
    first(valid_from) OVER (PARTITION BY unique_key ORDER BY run_id NULLS FIRST) AS loaded_at
FROM request_versions
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC NULLS LAST) = 1
