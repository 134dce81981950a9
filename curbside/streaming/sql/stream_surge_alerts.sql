SELECT date_trunc('hour', created_date) - to_hours(hours_before) AS period_start, incident_zip, complaint_type,
    count(DISTINCT unique_key) AS requests, min(unique_key) AS first_key
FROM staged_requests, range(6) AS periods(hours_before)
WHERE incident_zip IS NOT NULL AND complaint_type IS NOT NULL
GROUP BY ALL HAVING requests >= 3
