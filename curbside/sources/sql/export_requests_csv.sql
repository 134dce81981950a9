SELECT * REPLACE (
    replace(strftime(created_date, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS created_date,
    replace(strftime(closed_date, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS closed_date,
    strftime(loaded_at, '%Y-%m-%d %H:%M:%S') AS loaded_at
)
FROM service_requests
