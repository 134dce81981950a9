SELECT
    unique_key, count(*) AS runs, last(status ORDER BY run_id) AS status, last(agency ORDER BY run_id) AS agency,
    min(run_id) FILTER (status = 'Closed') AS first_closed_run,
    count(*) FILTER (status = 'Closed' AND status_before != 'Closed') AS closures,
    count(*) FILTER (status != 'Closed' AND status_before = 'Closed') AS reopenings,
    count(*) FILTER (agency != agency_before) AS handovers
FROM (
    SELECT
        *,
        lag(status IGNORE NULLS) OVER in_order AS status_before,
        lag(agency IGNORE NULLS) OVER in_order AS agency_before
    FROM (SELECT DISTINCT unique_key, run_id, status, agency FROM staged_requests)
    WINDOW in_order AS (PARTITION BY unique_key ORDER BY run_id)
)
GROUP BY unique_key
