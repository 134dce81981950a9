SELECT
    page_id, position::INT AS position, run_id, fetched_at::DATE AS ingest_date,
    unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude
FROM page_records
