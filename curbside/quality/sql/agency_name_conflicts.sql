SELECT
    agency, agency_name, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY agency) AS share,
    first(agency_name) OVER (PARTITION BY agency ORDER BY count(*) DESC, agency_name) AS main_name,
    max(created_date) AS last_seen
FROM service_requests
WHERE agency IS NOT NULL AND agency_name IS NOT NULL
GROUP BY agency, agency_name
QUALIFY count(*) OVER (PARTITION BY agency) > 1
