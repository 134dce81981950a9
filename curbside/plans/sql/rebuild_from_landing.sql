SELECT
    unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude,
    first(received_at) OVER (PARTITION BY unique_key ORDER BY run_id, record_id) AS loaded_at
FROM typed_raw
WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, record_id DESC) = 1
