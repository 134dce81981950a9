SELECT
    stage,
    created_date::DATE AS request_date,
    count(*) AS total_requests,
    count(*) FILTER (status = 'Closed') AS closed_requests,
    count(*) FILTER (status != 'Closed') AS open_requests,
    max(loaded_at) AS last_loaded_at
FROM (SELECT 'adopted' AS stage, * FROM service_requests UNION ALL SELECT 'loaded', * FROM upserted_requests)
GROUP BY ALL
