SELECT
    request_date,
    count(*) AS total_requests,
    count(*) FILTER (status = 'Closed') AS closed_requests,
    count(*) FILTER (status != 'Closed') AS open_requests
FROM dated_requests
GROUP BY request_date ORDER BY request_date DESC LIMIT 7
