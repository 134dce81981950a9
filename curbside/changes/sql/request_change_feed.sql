SELECT
    run_id, unique_key,
    CASE WHEN previous IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    [name FOR name IN [
        CASE WHEN agency IS DISTINCT FROM previous.agency THEN 'agency' END,
        CASE WHEN agency_name IS DISTINCT FROM previous.agency_name THEN 'agency_name' END,
        CASE WHEN borough IS DISTINCT FROM previous.borough THEN 'borough' END,
        CASE WHEN closed_date IS DISTINCT FROM previous.closed_date THEN 'closed_date' END,
        CASE WHEN complaint_type IS DISTINCT FROM previous.complaint_type THEN 'complaint_type' END,
        CASE WHEN created_date IS DISTINCT FROM previous.created_date THEN 'created_date' END,
        CASE WHEN descriptor IS DISTINCT FROM previous.descriptor THEN 'descriptor' END,
        CASE WHEN incident_zip IS DISTINCT FROM previous.incident_zip THEN 'incident_zip' END,
        CASE WHEN latitude IS DISTINCT FROM previous.latitude THEN 'latitude' END,
        CASE WHEN longitude IS DISTINCT FROM previous.longitude THEN 'longitude' END,
        CASE WHEN status IS DISTINCT FROM previous.status THEN 'status' END
    ] IF name IS NOT NULL] AS changed_fields,
    [name FOR name IN [
        CASE WHEN agency IS NULL AND previous.agency IS NOT NULL THEN 'agency' END,
        CASE WHEN agency_name IS NULL AND previous.agency_name IS NOT NULL THEN 'agency_name' END,
        CASE WHEN borough IS NULL AND previous.borough IS NOT NULL THEN 'borough' END,
        CASE WHEN closed_date IS NULL AND previous.closed_date IS NOT NULL THEN 'closed_date' END,
        CASE WHEN complaint_type IS NULL AND previous.complaint_type IS NOT NULL THEN 'complaint_type' END,
        CASE WHEN created_date IS NULL AND previous.created_date IS NOT NULL THEN 'created_date' END,
        CASE WHEN descriptor IS NULL AND previous.descriptor IS NOT NULL THEN 'descriptor' END,
        CASE WHEN incident_zip IS NULL AND previous.incident_zip IS NOT NULL THEN 'incident_zip' END,
        CASE WHEN latitude IS NULL AND previous.latitude IS NOT NULL THEN 'latitude' END,
        CASE WHEN longitude IS NULL AND previous.longitude IS NOT NULL THEN 'longitude' END,
        CASE WHEN status IS NULL AND previous.status IS NOT NULL THEN 'status' END
    ] IF name IS NOT NULL] AS erased_fields
FROM request_versions
WHERE run_id IS NOT NULL AND content IS DISTINCT FROM previous
