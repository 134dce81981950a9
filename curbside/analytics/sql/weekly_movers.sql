SELECT
    borough,
    (row_number() OVER (PARTITION BY borough ORDER BY abs(change) DESC, complaint_type NULLS FIRST))::INT AS rank,
    complaint_type, this_week, last_week, change, change / nullif(last_week, 0) AS change_ratio
FROM (
    SELECT borough, complaint_type,
        count(*) FILTER (days_ago < 7) AS this_week, count(*) FILTER (days_ago BETWEEN 7 AND 13) AS last_week,
        this_week - last_week AS change
    FROM dated_requests WHERE borough IS NOT NULL GROUP BY borough, complaint_type
)
WHERE change != 0
QUALIFY rank <= 5
