SELECT *, unique_key IN (
    SELECT unique_key FROM staged_requests
    WHERE run_id IN (SELECT DISTINCT run_id FROM staged_requests ORDER BY run_id DESC LIMIT 2)
) AS waiting
FROM upserted_requests
