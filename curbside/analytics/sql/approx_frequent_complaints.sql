SELECT incident_zip, complaint_type, count(*) AS requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM service_requests WHERE incident_zip IS NOT NULL AND complaint_type IS NOT NULL
GROUP BY incident_zip, complaint_type
QUALIFY requests * 1000 >= total_requests
