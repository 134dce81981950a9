SELECT request_date, status, count(*) AS count FROM dated_requests WHERE days_ago < 7 GROUP BY ALL
