WITH steps AS (
    SELECT *, epoch_us(created_date) - epoch_us(lag(created_date) OVER in_order) > 168 * 3600e6 AS starts_anew
    FROM service_requests
    WHERE complaint_type IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    WINDOW in_order AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_date, unique_key)
),
episodes AS (
    SELECT *, count(*) FILTER (starts_anew) OVER in_order AS episode FROM steps
    WINDOW in_order AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_date, unique_key)
)
SELECT
    first(unique_key ORDER BY created_date, unique_key) AS first_key,
    latitude, longitude, complaint_type,
    count(*) AS requests,
    min(created_date) AS started_at,
    max(created_date) AS ended_at,
    count(*) FILTER (status != 'Closed') AS open_requests
FROM episodes
GROUP BY latitude, longitude, complaint_type, episode HAVING requests > 1
