SELECT
    agency, borough, count(*) AS open_requests,
    count(*) FILTER (days_ago <= 1) AS days_0_1,
    count(*) FILTER (days_ago BETWEEN 2 AND 7) AS days_2_7,
    count(*) FILTER (days_ago BETWEEN 8 AND 30) AS days_8_30,
    count(*) FILTER (days_ago > 30) AS days_over_30,
    first(unique_key ORDER BY created_date, unique_key) AS oldest_key,
    max(days_ago)::INT AS oldest_days
FROM dated_requests WHERE status != 'Closed'
GROUP BY ALL
