WITH verdicts AS (
    SELECT
        run_id,
        started_at::DATE AS run_date,
        CASE
            WHEN count(unique_key) = 0 THEN ['not_empty']
            WHEN bool_or(borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND'))
                THEN ['borough_valid']
            ELSE []
        END AS failed_checks
    FROM all_runs LEFT JOIN load_runs USING (run_id) LEFT JOIN cleaned_raw USING (run_id)
    GROUP BY run_id, run_date
),
versions AS (
    SELECT run_id, unique_key, created_date, status FROM cleaned_raw
    UNION ALL
    SELECT NULL, unique_key, created_date, status FROM service_requests
),
table_after_run AS (
    SELECT all_runs.run_id, created_date::DATE AS request_date, status
    FROM all_runs JOIN versions ON versions.run_id IS NULL OR versions.run_id <= all_runs.run_id
    QUALIFY row_number() OVER (PARTITION BY all_runs.run_id, unique_key ORDER BY versions.run_id DESC NULLS LAST) = 1
)
SELECT
    run_id, run_date, IF(len(failed_checks) = 0, 'PASS', 'FAIL') AS quality_status, failed_checks, request_date,
    count(request_date) AS total_requests,
    count(*) FILTER (status = 'Closed') AS closed_requests,
    count(*) FILTER (status != 'Closed') AS open_requests
FROM verdicts LEFT JOIN table_after_run USING (run_id)
GROUP BY run_id, run_date, failed_checks, request_date
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY request_date DESC) <= 7
