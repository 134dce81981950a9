SELECT
    (3 - grouping(month_start) - grouping(borough) - grouping(complaint_type))::INT AS level,
    month_start, borough, complaint_type,
    count(*) AS total_requests,
    count(*) FILTER (status = 'Closed') AS closed_requests,
    count(*) FILTER (status != 'Closed') AS open_requests
FROM (SELECT *, date_trunc('month', created_date)::DATE AS month_start FROM service_requests)
GROUP BY ROLLUP (month_start, borough, complaint_type)
HAVING total_requests > 0
