WITH runs AS (
    SELECT run_id, count(DISTINCT unique_key) AS upserted_rows, date_trunc('second', max(created_date)) AS saved_cursor
    FROM staged_requests GROUP BY run_id
),
table_after_run AS (
    SELECT runs.run_id, rows.status
    FROM runs JOIN request_versions rows ON rows.run_id IS NULL OR rows.run_id <= runs.run_id
    QUALIFY row_number() OVER (PARTITION BY runs.run_id, unique_key ORDER BY rows.run_id DESC NULLS LAST) = 1
)
SELECT run_id, upserted_rows, count(*) AS table_rows, count(*) FILTER (status = 'Closed') AS closed_rows, saved_cursor
FROM runs JOIN table_after_run USING (run_id)
GROUP BY ALL
