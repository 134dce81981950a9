SELECT
    report AS chart,
    (row_number() OVER (PARTITION BY report ORDER BY count, label NULLS FIRST))::INT AS position,
    label, count
FROM daily_rankings WHERE days_ago = 0
