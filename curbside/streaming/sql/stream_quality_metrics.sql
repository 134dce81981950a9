SELECT
    run_id,
    count(*) AS records,
    count(*) FILTER (unique_key IS NULL) AS null_keys,
    count(*) FILTER (created_date IS NULL) AS null_created,
    count(*) - count(DISTINCT [unique_key]) AS repeated_keys,
    count(*) FILTER (borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')) AS bad_boroughs,
    CASE WHEN null_keys + null_created + repeated_keys + bad_boroughs = 0 THEN 'PASS' ELSE 'FAIL' END AS quality_status
FROM typed_raw
GROUP BY run_id
