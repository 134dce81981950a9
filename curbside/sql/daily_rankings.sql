-- Both top-ten lists, for every day.
SELECT *, row_number() OVER (PARTITION BY report, request_date ORDER BY count DESC, label NULLS FIRST)::INT AS rank
FROM (
    SELECT 'top_complaints' AS report, request_date, days_ago, complaint_type AS label, count(*) AS count
    FROM dated_requests GROUP BY ALL
    UNION ALL
    SELECT 'top_agencies', request_date, days_ago, agency_name, count(*)
    FROM dated_requests WHERE agency_name IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
