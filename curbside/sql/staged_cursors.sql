-- For each staged run, the latest creation second known before it.
SELECT run_id, date_trunc('second', greatest(
    (SELECT max(created_date) FROM service_requests),
    (SELECT max(created_date) FROM staged_requests earlier WHERE earlier.run_id < runs.run_id)
)) AS cursor_at
FROM (SELECT DISTINCT run_id FROM staged_requests) runs
