SELECT * FROM (
    SELECT unique_key, unnest([
        CASE WHEN borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') THEN 'bad_borough' END,
        CASE WHEN NOT regexp_full_match(incident_zip, '[0-9]{5}') THEN 'bad_zip' END,
        CASE WHEN closed_date < created_date THEN 'closed_before_created' END,
        CASE WHEN status = 'Closed' AND closed_date IS NULL THEN 'closed_without_date' END,
        CASE WHEN status != 'Closed' AND closed_date IS NOT NULL THEN 'open_with_closed_date' END,
        CASE WHEN (latitude IS NULL) != (longitude IS NULL) OR isnan(latitude) OR isnan(longitude)
            OR abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0) THEN 'bad_coordinates' END
    ]) AS rule, request_date, agency
    FROM dated_requests
)
WHERE rule IS NOT NULL
