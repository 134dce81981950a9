SELECT
    page_id, run_id, shape,
    len([element FOR element IN elements IF json_type(element) = 'OBJECT']) AS records,
    len(elements) - records AS skipped,
    CASE WHEN body IS NOT NULL THEN nullif(min(page_id) OVER (PARTITION BY run_id, body), page_id) END AS repeat_of
FROM page_lists
