WITH judged AS (
    SELECT *, borough IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') AS is_valid
    FROM service_requests
),
usual AS (
    SELECT
        incident_zip,
        borough AS suggested_borough,
        count(*) / sum(count(*)) OVER (PARTITION BY incident_zip) AS support
    FROM judged WHERE is_valid AND regexp_full_match(incident_zip, '[0-9]{5}')
    GROUP BY incident_zip, borough
    QUALIFY row_number() OVER (PARTITION BY incident_zip ORDER BY count(*) DESC, borough) = 1
)
SELECT
    unique_key,
    CASE
        WHEN borough IS NULL THEN 'missing'
        WHEN NOT is_valid THEN 'invalid'
        WHEN borough != suggested_borough THEN 'conflict'
    END AS issue,
    borough, incident_zip, suggested_borough, support
FROM judged LEFT JOIN usual USING (incident_zip)
WHERE issue IS NOT NULL
