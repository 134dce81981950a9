-- The stored requests with their day and its distance from the latest day.
SELECT *, created_date::DATE AS request_date, max(created_date::DATE) OVER () - created_date::DATE AS days_ago
FROM service_requests
