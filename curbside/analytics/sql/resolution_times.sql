WITH timed AS (
    SELECT *, CASE
        WHEN status = 'Closed' AND closed_date >= created_date
        THEN (epoch_us(closed_date) - epoch_us(created_date)) / 3600e6
    END AS duration
    FROM service_requests
),
listed AS (
    SELECT
        agency, complaint_type,
        count(*) AS requests,
        coalesce(list(duration ORDER BY duration) FILTER (duration IS NOT NULL), []) AS hours
    FROM timed GROUP BY ALL
)
SELECT
    agency, complaint_type, requests,
    len(hours) AS resolved,
    list_avg(hours) AS mean_hours,
    hours[(len(hours) + 1) // 2] AS median_hours,
    hours[(9 * len(hours) + 9) // 10] AS p90_hours
FROM listed
