WITH stripped AS (
    SELECT record_id, regexp_replace(COLUMNS('_key$|_date$'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM raw_requests
),
other_forms AS (
    SELECT
        record_id,
        try_cast(regexp_extract(unique_key, '^SR-(\d+)$', 1) AS BIGINT) AS unique_key,
        CASE
            WHEN regexp_full_match(COLUMNS('_date$'), '\d\d/\d\d/\d{4} \d\d:\d\d')
            THEN try_strptime(COLUMNS('_date$'), '%m/%d/%Y %H:%M')
        END
    FROM stripped
),
retyped AS (
    SELECT
        record_id, run_id, status,
        typed.unique_key IS NULL OR typed.created_date IS NULL AS quarantined,
        coalesce(typed.unique_key, other.unique_key) AS unique_key,
        coalesce(typed.created_date, other.created_date) AS created_date,
        coalesce(typed.closed_date, other.closed_date) AS closed_date
    FROM typed_raw typed JOIN other_forms other USING (record_id)
),
winners AS (
    SELECT unique_key, record_id AS winner, status AS final_status FROM retyped
    WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, record_id DESC) = 1
)
SELECT
    record_id, run_id, unique_key, created_date, closed_date,
    CASE
        WHEN unique_key IS NULL OR created_date IS NULL THEN 'unreadable'
        WHEN winner != record_id THEN 'superseded'
        WHEN unique_key IN (SELECT unique_key FROM service_requests UNION SELECT unique_key FROM cleaned_raw)
            THEN 'updated'
        ELSE 'inserted'
    END AS outcome,
    IF(created_date IS NULL, NULL, final_status) AS table_status
FROM retyped LEFT JOIN winners USING (unique_key)
WHERE quarantined
