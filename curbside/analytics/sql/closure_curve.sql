WITH spans AS (
    SELECT *, IF(status = 'Closed', closed_date, max(created_date) OVER ()) AS followed_until FROM service_requests
),
followed AS (
    SELECT
        agency,
        status = 'Closed' AS is_resolved,
        ((epoch_us(followed_until) - epoch_us(created_date)) // 86400000000)::INT AS days
    FROM spans WHERE status != 'Closed' OR (status = 'Closed' AND closed_date >= created_date)
),
steps AS (
    SELECT
        agency, days,
        (
            SELECT count(*) FROM followed other
            WHERE other.agency IS NOT DISTINCT FROM followed.agency AND other.days >= followed.days
        ) AS at_risk,
        count(*) AS closed
    FROM followed WHERE is_resolved GROUP BY agency, days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY days) AS still_open FROM steps
