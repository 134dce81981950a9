SELECT unnest(generate_series(min(created_date)::DATE, max(created_date)::DATE, INTERVAL 1 DAY))::DATE AS request_date
FROM service_requests
