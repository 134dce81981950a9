WITH full_table AS (
    SELECT * FROM request_versions
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC NULLS LAST) = 1
),
cursor_table AS (
    SELECT * FROM request_versions LEFT JOIN staged_cursors USING (run_id)
    WHERE cursor_at IS NULL OR created_date > cursor_at
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC NULLS LAST) = 1
)
SELECT
    unique_key, CASE WHEN loaded.content IS NULL THEN 'absent' ELSE 'stale' END AS problem,
    offered.run_id AS last_run_id, offered.status AS source_status, loaded.status AS loaded_status
FROM full_table offered LEFT JOIN cursor_table loaded USING (unique_key)
WHERE offered.content IS DISTINCT FROM loaded.content
