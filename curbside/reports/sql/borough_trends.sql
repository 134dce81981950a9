SELECT request_date, borough, count(*) AS count
FROM dated_requests WHERE days_ago < 7 AND borough IS NOT NULL
GROUP BY ALL
