SELECT
    unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude, run_id
FROM request_versions
WHERE valid_from <= TIMESTAMP '2024-04-28 00:00:00'
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC NULLS LAST) = 1
