WITH keyed AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY unique_key, run_id) AS versions_in_run
    FROM (
        SELECT *, struct_pack(
            created_date, closed_date, agency, agency_name, complaint_type,
            descriptor, status, borough, incident_zip, latitude, longitude
        ) AS content
        FROM typed_raw WHERE unique_key IS NOT NULL
    )
)
SELECT
    unique_key,
    count(*) AS records,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT content) AS versions,
    count(DISTINCT run_id) FILTER (versions_in_run > 1) AS conflicting_runs,
    last(record_id ORDER BY run_id, record_id) AS last_record_id
FROM keyed
GROUP BY unique_key HAVING records > 1
