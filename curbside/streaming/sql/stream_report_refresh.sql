SELECT
    created_date::DATE AS request_date,
    count(*) AS total_requests,
    count(*) FILTER (status = 'Closed') AS closed_requests,
    count(*) FILTER (status != 'Closed') AS open_requests,
    row_number() OVER (ORDER BY request_date DESC) <= 7 AS in_report
FROM upserted_requests
GROUP BY request_date
