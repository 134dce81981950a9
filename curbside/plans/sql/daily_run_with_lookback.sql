WITH this_run AS (SELECT * FROM run_cursors JOIN load_runs USING (run_id) ORDER BY run_id DESC LIMIT 1),
batch AS (
    SELECT * EXCLUDE (record_id, run_id, received_at) FROM typed_raw
    WHERE unique_key IS NOT NULL AND created_date > (SELECT cursor_at - INTERVAL 30 DAY FROM this_run)
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, record_id DESC) = 1
),
loaded AS (
    SELECT
        batch.*,
        coalesce(stored.loaded_at, (SELECT started_at FROM this_run)) AS loaded_at,
        stored.unique_key IS NOT NULL AND stored.status IS DISTINCT FROM 'Closed'
            AND batch.status IS NOT DISTINCT FROM 'Closed'
            AND batch.created_date <= (SELECT cursor_at FROM this_run) AS late_closure
    FROM batch LEFT JOIN service_requests stored ON stored.unique_key = batch.unique_key
    UNION ALL
    SELECT *, false FROM service_requests ANTI JOIN batch USING (unique_key)
)
SELECT
    *,
    (SELECT date_trunc('second', greatest(max(created_date), (SELECT cursor_at FROM this_run))) FROM batch)
        AS next_cursor
FROM loaded
