-- The records of both text feeds, stripped and typed. (run_id, page_id, position) is their order of arrival.
WITH sent AS (
    SELECT 'raw' AS feed, 0 AS page_id, * RENAME (record_id AS position, landed_at AS received_at) FROM raw_requests
    UNION ALL BY NAME
    SELECT 'pages' AS feed, * EXCLUDE record RENAME (fetched_at AS received_at) FROM page_records
),
stripped AS (
    SELECT
        feed, run_id, page_id, position, received_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (feed, run_id, page_id, position, received_at)),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        )
    FROM sent
)
SELECT
    feed, run_id, page_id, position, received_at,
    CASE
        WHEN regexp_full_match(unique_key, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND try_cast(unique_key AS DECIMAL(38, 19)) % 1 = 0
        THEN try_cast(try_cast(unique_key AS DECIMAL(38, 19)) AS BIGINT)
    END AS unique_key,
    CASE
        WHEN regexp_full_match(
            COLUMNS('_date$'),
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
        )
        THEN try_cast(regexp_replace(COLUMNS('_date$'), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - CASE
            WHEN regexp_matches(COLUMNS('_date$'), '[+-]\d\d:\d\d$')
            THEN to_hours(try_cast((COLUMNS('_date$'))[-6:-4] AS INT))
                + to_minutes(try_cast((COLUMNS('_date$'))[-6] || (COLUMNS('_date$'))[-2:] AS INT))
            ELSE INTERVAL 0 MINUTE
        END
    END,
    agency, agency_name, complaint_type, descriptor, status, borough, incident_zip,
    CASE
        WHEN regexp_full_match(COLUMNS('latitude|longitude'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(COLUMNS('latitude|longitude') AS DOUBLE))
        THEN try_cast(COLUMNS('latitude|longitude') AS DOUBLE)
    END
FROM stripped
