WITH stages AS (SELECT 'typed' AS stage, * FROM typed_raw UNION ALL SELECT 'cleaned', * FROM cleaned_raw),
offenders AS (
    SELECT
        run_id, stage,
        count(*) FILTER (unique_key IS NULL) AS key_not_null,
        count(*) - count(DISTINCT [unique_key]) AS key_unique,
        count(*) FILTER (created_date IS NULL) AS created_not_null,
        count(*) FILTER (borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')) AS borough_valid
    FROM stages GROUP BY ALL
),
checks AS (
    SELECT run_id, stage, check_name, failed_rows, failed_rows = 0 AS passed
    FROM offenders UNPIVOT (failed_rows FOR check_name IN (key_not_null, key_unique, created_not_null, borough_valid))
    UNION ALL
    SELECT run_id, stage, 'not_empty', 0, key_unique IS NOT NULL
    FROM (SELECT run_id, unnest(['typed', 'cleaned']) AS stage FROM all_runs) LEFT JOIN offenders USING (run_id, stage)
)
SELECT *, bool_and(passed) OVER (PARTITION BY run_id, stage) AS stage_passed FROM checks
