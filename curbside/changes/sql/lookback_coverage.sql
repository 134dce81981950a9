SELECT
    run_id, lookback_days,
    count(*) FILTER (pulled) AS pulled_rows,
    count(*) FILTER (is_news AND pulled) AS caught_news,
    count(*) FILTER (is_news AND NOT pulled) AS missed_news
FROM (
    SELECT run_id, lookback_days, content IS DISTINCT FROM previous AS is_news,
        cursor_at IS NULL OR created_date > cursor_at - to_days(lookback_days) AS pulled
    FROM request_versions JOIN staged_cursors USING (run_id), unnest([0, 1, 3, 7, 14, 30]) AS trials(lookback_days)
)
GROUP BY ALL
