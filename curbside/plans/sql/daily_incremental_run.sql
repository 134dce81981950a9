WITH this_run AS (SELECT cursor_at FROM run_cursors ORDER BY run_id DESC LIMIT 1),
pulled AS (SELECT * FROM typed_raw WHERE created_date > (SELECT cursor_at FROM this_run)),
batch AS (
    SELECT * FROM pulled WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, record_id DESC) = 1
),
loaded AS (
    SELECT created_date, status FROM batch
    UNION ALL
    SELECT created_date, status FROM service_requests ANTI JOIN batch USING (unique_key)
)
SELECT
    created_date::DATE AS request_date,
    count(*) AS total_requests,
    count(*) FILTER (status = 'Closed') AS closed_requests,
    count(*) FILTER (status != 'Closed') AS open_requests,
    (SELECT count(*) FROM pulled) AS pulled_rows,
    (SELECT count(*) FROM batch) AS upserted_rows,
    coalesce(
        (SELECT date_trunc('second', max(created_date)) FROM batch), (SELECT cursor_at FROM this_run)
    ) AS next_cursor
FROM loaded
GROUP BY request_date ORDER BY request_date DESC LIMIT 7
