WITH candidates AS (
    SELECT record_id, sent.unique_key, typed.created_date,
        row_number() OVER (ORDER BY typed.created_date, record_id) AS position
    FROM typed_raw typed JOIN raw_requests sent USING (record_id)
    WHERE typed.created_date > (
        SELECT coalesce(date_trunc('second', max(created_date)), '-infinity') FROM service_requests
    )
)
SELECT *, ((position - 1) // 50000 + 1)::INT AS page_number
FROM candidates
WHERE date_trunc('second', created_date)
    <= (SELECT date_trunc('second', max(created_date)) FROM candidates WHERE position <= 250000)
