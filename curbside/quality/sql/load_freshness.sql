WITH delays AS (
    SELECT request_date, loaded_at, greatest(epoch_us(loaded_at) - epoch_us(created_date), 0) / 3600e6 AS hours
    FROM dated_requests
)
SELECT
    request_date, count(hours) AS requests, requests = 0 AS is_gap, count(*) FILTER (hours > 48) AS late_requests,
    avg(hours) AS mean_delay_hours, max(hours) AS max_delay_hours, max(loaded_at) AS complete_at
FROM calendar_days LEFT JOIN delays USING (request_date)
GROUP BY request_date
