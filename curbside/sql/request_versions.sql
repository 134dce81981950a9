-- Every row a request has had, the stored one first, each beside the one before it.
WITH all_rows AS (
    SELECT * EXCLUDE loaded_at, loaded_at AS valid_from FROM service_requests
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE staged_at, staged_at AS valid_from FROM staged_requests
),
packed AS (
    SELECT *, struct_pack(
        created_date, closed_date, agency, agency_name, complaint_type,
        descriptor, status, borough, incident_zip, latitude, longitude
    ) AS content
    FROM all_rows
)
SELECT *, lag(content) OVER (PARTITION BY unique_key ORDER BY run_id NULLS FIRST) AS previous
FROM packed
