WITH landed AS (
    SELECT * FROM cleaned_raw QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC) = 1
),
compared AS (
    SELECT unique_key, record_id, stored.loaded_at IS NULL AS is_missing, [name FOR name IN [
        CASE WHEN landed.agency IS DISTINCT FROM stored.agency THEN 'agency' END,
        CASE WHEN landed.agency_name IS DISTINCT FROM stored.agency_name THEN 'agency_name' END,
        CASE WHEN landed.borough IS DISTINCT FROM stored.borough THEN 'borough' END,
        CASE WHEN landed.closed_date IS DISTINCT FROM stored.closed_date THEN 'closed_date' END,
        CASE WHEN landed.complaint_type IS DISTINCT FROM stored.complaint_type THEN 'complaint_type' END,
        CASE WHEN landed.created_date IS DISTINCT FROM stored.created_date THEN 'created_date' END,
        CASE WHEN landed.descriptor IS DISTINCT FROM stored.descriptor THEN 'descriptor' END,
        CASE WHEN landed.incident_zip IS DISTINCT FROM stored.incident_zip THEN 'incident_zip' END,
        CASE WHEN landed.latitude IS DISTINCT FROM stored.latitude THEN 'latitude' END,
        CASE WHEN landed.longitude IS DISTINCT FROM stored.longitude THEN 'longitude' END,
        CASE WHEN landed.status IS DISTINCT FROM stored.status THEN 'status' END
    ] IF name IS NOT NULL] AS differences
    FROM landed LEFT JOIN service_requests stored USING (unique_key)
)
SELECT
    unique_key, record_id,
    CASE WHEN is_missing THEN 'missing' WHEN len(differences) = 0 THEN 'same' ELSE 'different' END AS state,
    CASE WHEN is_missing THEN [] ELSE differences END AS different_fields
FROM compared
