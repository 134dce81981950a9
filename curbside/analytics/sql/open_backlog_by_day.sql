WITH spans AS (
    SELECT
        agency,
        created_date::DATE AS opens,
        CASE
            WHEN status != 'Closed' THEN 'infinity'::DATE
            WHEN closed_date >= created_date THEN closed_date::DATE
            ELSE created_date::DATE
        END AS closes,
        count(*) AS requests
    FROM service_requests WHERE status IS NOT NULL GROUP BY ALL
)
SELECT
    agency, request_date,
    coalesce(sum(requests) FILTER (opens = request_date), 0)::BIGINT AS opened,
    coalesce(sum(requests) FILTER (closes = request_date), 0)::BIGINT AS closed,
    coalesce(sum(requests) FILTER (opens <= request_date AND closes > request_date), 0)::BIGINT AS backlog
FROM calendar_days, spans
GROUP BY ALL
