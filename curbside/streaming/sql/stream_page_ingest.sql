SELECT
    page_id, position::INT AS position, run_id,
    unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude
FROM typed_records
WHERE feed = 'pages' AND unique_key IS NOT NULL AND created_date IS NOT NULL
