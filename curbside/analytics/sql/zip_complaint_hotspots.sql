SELECT * EXCLUDE all_requests, (requests / zip_requests) / (type_requests / all_requests) AS lift
FROM (
    SELECT
        incident_zip, complaint_type, count(*) AS requests,
        (sum(count(*)) OVER (PARTITION BY incident_zip))::BIGINT AS zip_requests,
        (sum(count(*)) OVER (PARTITION BY complaint_type))::BIGINT AS type_requests,
        sum(count(*)) OVER () AS all_requests
    FROM service_requests WHERE regexp_full_match(incident_zip, '[0-9]{5}') AND complaint_type IS NOT NULL
    GROUP BY incident_zip, complaint_type
)
WHERE requests >= 5 AND requests * all_requests >= 2::HUGEINT * zip_requests * type_requests
