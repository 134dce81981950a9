SELECT
    record_id, typed.run_id,
    [reason FOR reason IN [
        CASE WHEN typed.unique_key IS NULL THEN 'bad_key' END,
        CASE WHEN typed.created_date IS NULL THEN 'bad_created_date' END,
        CASE WHEN typed.unique_key IS NOT NULL AND typed.created_date IS NOT NULL AND kept.run_id IS NULL
            THEN 'superseded' END,
        CASE WHEN typed.borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
            THEN 'bad_borough' END
    ] IF reason IS NOT NULL] AS reasons,
    kept.run_id IS NULL AS dropped,
    sent.unique_key, sent.created_date, sent.borough
FROM typed_raw typed JOIN raw_requests sent USING (record_id) LEFT JOIN cleaned_raw kept USING (record_id)
WHERE len(reasons) > 0
