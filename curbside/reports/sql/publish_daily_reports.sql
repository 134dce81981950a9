WITH metrics AS (
    SELECT
        request_date,
        count(*) AS total,
        count(*) FILTER (status = 'Closed') AS closed,
        count(*) FILTER (status != 'Closed') AS open
    FROM dated_requests GROUP BY request_date ORDER BY request_date DESC LIMIT 7
),
week AS (SELECT * FROM dated_requests WHERE days_ago < 7)
SELECT 'metrics' AS report, request_date, label, count FROM metrics UNPIVOT (count FOR label IN (total, closed, open))
UNION ALL
SELECT report, request_date, label, count FROM daily_rankings WHERE days_ago = 0
UNION ALL
SELECT 'borough_trends', request_date, borough, count(*) FROM week WHERE borough IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'status_trends', request_date, status, count(*) FROM week GROUP BY ALL
