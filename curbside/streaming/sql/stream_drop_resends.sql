SELECT
    unique_key, created_date, closed_date, agency, agency_name, complaint_type,
    descriptor, status, borough, incident_zip, latitude, longitude
FROM typed_raw WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
EXCEPT
SELECT * EXCLUDE loaded_at FROM service_requests
