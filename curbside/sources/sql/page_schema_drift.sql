WITH members AS (
    SELECT run_id, member.key AS member, CASE member.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM page_records, json_each(record) member
)
SELECT
    run_id, member, json_type, count(*) AS records,
    (SELECT count(*) FROM page_records run WHERE run.run_id = members.run_id) AS run_records,
    member IN (
        'unique_key', 'created_date', 'closed_date', 'agency', 'agency_name', 'complaint_type',
        'descriptor', 'status', 'borough', 'incident_zip', 'latitude', 'longitude'
    ) AS expected,
    min(run_id) OVER (PARTITION BY member, json_type) AS first_run_id
FROM members
GROUP BY run_id, member, json_type
