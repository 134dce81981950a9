WITH shares AS (
    SELECT field_name, week_start, value, count(*) AS requests,
        count(*) / sum(count(*)) OVER (PARTITION BY field_name, week_start) AS share
    FROM (
        SELECT date_trunc('week', created_date)::DATE AS week_start, complaint_type, agency, borough
        FROM service_requests
    )
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (complaint_type, agency, borough))
    GROUP BY field_name, week_start, value
)
SELECT
    coalesce(now.field_name, before.field_name) AS field_name,
    coalesce(now.week_start, before.week_start + 7) AS week_start,
    sum(now.requests)::BIGINT AS requests,
    sum(abs(coalesce(now.share, 0) - coalesce(before.share, 0))) / 2 AS drift,
    count(*) FILTER (before.share IS NULL) AS new_values,
    count(*) FILTER (now.share IS NULL) AS lost_values
FROM shares now FULL JOIN shares before
    ON now.field_name = before.field_name AND now.week_start = before.week_start + 7
    AND now.value IS NOT DISTINCT FROM before.value
GROUP BY 1, 2
HAVING count(now.share) > 0 AND count(before.share) > 0
