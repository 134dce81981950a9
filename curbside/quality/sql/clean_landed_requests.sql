SELECT
    run_id, unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude
FROM cleaned_raw
