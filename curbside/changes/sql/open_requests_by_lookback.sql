SELECT
    lookback_days::INT AS lookback_days,
    count(*) AS pulled_rows,
    count(*) FILTER (status != 'Closed') AS open_covered,
    open_covered / (SELECT count(*) FROM service_requests WHERE status != 'Closed') AS open_share
FROM (SELECT DISTINCT days_ago AS lookback_days FROM dated_requests WHERE status != 'Closed')
JOIN dated_requests ON days_ago <= lookback_days
GROUP BY lookback_days
