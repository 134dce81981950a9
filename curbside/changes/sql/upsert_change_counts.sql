SELECT
    run_id,
    count(*) AS upserted_rows,
    count(*) FILTER (previous IS NULL) AS inserted_rows,
    count(*) FILTER (previous IS NOT NULL AND content IS DISTINCT FROM previous) AS updated_rows,
    count(*) FILTER (content IS NOT DISTINCT FROM previous) AS unchanged_rows,
    count(*) FILTER (created_date::DATE != previous.created_date::DATE) AS moved_rows,
    (SELECT count(*) FROM staged_requests sent WHERE sent.run_id = versions.run_id) - count(*) AS repeated_rows
FROM request_versions versions
WHERE run_id IS NOT NULL
GROUP BY run_id
