SELECT
    run_id,
    (SELECT count(*) FROM raw_requests pulled WHERE pulled.run_id = runs.run_id) AS pulled_rows,
    count(unique_key) AS upserted_rows,
    count(*) FILTER (created_date > received_at) AS future_rows,
    CASE WHEN upserted_rows = 0 OR bool_or(borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND'))
        THEN 'FAIL' ELSE 'PASS' END AS quality_status,
    last(date_trunc('second', max(created_date)) IGNORE NULLS) OVER (ORDER BY run_id) AS cursor_after
FROM all_runs runs LEFT JOIN cleaned_raw USING (run_id)
GROUP BY run_id
