WITH days AS (
    SELECT
        request_date,
        count(unique_key) AS total_requests,
        count(*) FILTER (status = 'Closed') AS closed_requests,
        count(*) FILTER (status != 'Closed') AS open_requests
    FROM calendar_days LEFT JOIN dated_requests USING (request_date) GROUP BY request_date
)
SELECT
    *,
    closed_requests / nullif(total_requests, 0) AS closed_share,
    (
        SELECT sum(total_requests)::BIGINT FROM days week WHERE days.request_date - week.request_date BETWEEN 0 AND 6
    ) AS week_requests,
    total_requests - (
        SELECT total_requests FROM days earlier WHERE days.request_date - earlier.request_date = 7
    ) AS week_change
FROM days
