-- The second after which each run pulls, and where it comes from.
WITH stripped AS (
    SELECT *, regexp_replace(
        cursor_text, '^[\t-\r\x{85}\p{Z}]*\x{FEFF}*[\t-\r\x{85}\p{Z}]*|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    ) AS text
    FROM load_runs
),
parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(
            text,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
        )
        THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - CASE
            WHEN regexp_matches(text, '[+-]\d\d:\d\d$')
            THEN to_hours(try_cast(text[-6:-4] AS INT)) + to_minutes(try_cast(text[-6] || text[-2:] AS INT))
            ELSE INTERVAL 0 MINUTE
        END
    END AS saved
    FROM stripped
)
SELECT
    run_id,
    CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN saved IS NULL THEN 'unreadable' ELSE 'saved' END AS origin,
    date_trunc('second', coalesce(saved, started_at - INTERVAL 24 HOUR)) AS cursor_at
FROM parsed
