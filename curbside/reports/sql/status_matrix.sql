WITH week AS (SELECT * FROM dated_requests WHERE days_ago < 7 AND status IS NOT NULL),
cells AS (SELECT * FROM (SELECT DISTINCT request_date FROM week), (SELECT DISTINCT status FROM week))
SELECT request_date, status, count(unique_key) AS count,
    (sum(count(unique_key)) OVER (PARTITION BY request_date ORDER BY status))::BIGINT AS stacked_count
FROM cells LEFT JOIN week USING (request_date, status)
GROUP BY request_date, status
