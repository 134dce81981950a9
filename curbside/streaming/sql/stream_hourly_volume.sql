SELECT date_trunc('hour', created_date) AS hour_start, borough,
    count(DISTINCT unique_key) AS requests, count(DISTINCT unique_key) FILTER (status = 'Closed') AS closed_requests
FROM staged_requests WHERE borough IS NOT NULL
GROUP BY ALL
