SELECT borough, list(request_date ORDER BY request_date) AS request_dates, list(count ORDER BY request_date) AS counts
FROM (
    SELECT request_date, borough, count(*) AS count
    FROM dated_requests WHERE days_ago < 7 AND borough IS NOT NULL
    GROUP BY ALL
)
GROUP BY borough
