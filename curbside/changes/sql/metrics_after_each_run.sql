-- A full recount of the table before and after each run.
WITH periods AS (
    SELECT
        run_id AS since,
        lead(run_id) OVER (PARTITION BY unique_key ORDER BY run_id NULLS FIRST) AS until,
        created_date::DATE AS request_date,
        status
    FROM request_versions
),
states AS (
    SELECT
        run_id, request_date, status,
        (since IS NULL OR since < run_id) AND (until IS NULL OR until >= run_id) AS was_current,
        (since IS NULL OR since <= run_id) AND (until IS NULL OR until > run_id) AS is_current
    FROM (SELECT DISTINCT run_id FROM staged_requests), periods
)
SELECT
    run_id, request_date,
    count(*) FILTER (is_current) AS total_requests,
    count(*) FILTER (is_current AND status = 'Closed') AS closed_requests,
    count(*) FILTER (is_current AND status != 'Closed') AS open_requests,
    total_requests - count(*) FILTER (was_current) AS total_change,
    closed_requests - count(*) FILTER (was_current AND status = 'Closed') AS closed_change
FROM states
GROUP BY run_id, request_date HAVING total_requests > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY request_date DESC) <= 7
