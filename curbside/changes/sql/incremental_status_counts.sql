-- A full recount of the table before and after each run.
WITH periods AS (
    SELECT run_id AS since, lead(run_id) OVER (PARTITION BY unique_key ORDER BY run_id NULLS FIRST) AS until,
        created_date::DATE AS request_date, status
    FROM request_versions
),
recounts AS (
    SELECT run_id, request_date, status,
        count(*) FILTER ((since IS NULL OR since < run_id) AND (until IS NULL OR until >= run_id)) AS count_before,
        count(*) FILTER ((since IS NULL OR since <= run_id) AND (until IS NULL OR until > run_id)) AS count_after
    FROM (SELECT DISTINCT run_id FROM staged_requests), periods
    GROUP BY ALL
)
SELECT run_id, request_date, status, count_after - count_before AS delta, count_after FROM recounts WHERE delta != 0
