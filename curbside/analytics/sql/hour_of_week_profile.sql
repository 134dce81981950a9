WITH counts AS (
    SELECT agency, isodow(created_date) AS day_made, hour(created_date) AS hour_made, count(*) AS count
    FROM service_requests GROUP BY ALL
)
SELECT
    agency, weekday::INT AS weekday, hour::INT AS hour,
    coalesce(sum(count) FILTER (day_made = weekday AND hour_made = hour), 0)::BIGINT AS requests,
    requests / sum(count) AS share
FROM counts, range(1, 8) AS weekdays(weekday), range(24) AS hours(hour)
GROUP BY agency, weekday, hour
