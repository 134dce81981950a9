WITH RECURSIVE seconds AS (
    SELECT
        date_trunc('second', created_date) AS second,
        count(*) AS requests,
        sum(count(*)) OVER (ORDER BY second) AS total
    FROM service_requests GROUP BY second
),
cuts(row_limit, pull_number, taken_before, taken) AS (
    SELECT unnest([1000, 250000]), 0::BIGINT, 0::HUGEINT, 0::HUGEINT
    UNION ALL
    SELECT row_limit, pull_number + 1, taken,
        (SELECT coalesce(min(total) FILTER (total >= taken + row_limit), max(total)) FROM seconds)
    FROM cuts WHERE taken < (SELECT max(total) FROM seconds)
)
SELECT
    row_limit, pull_number,
    min(second) AS first_second, max(second) AS last_second, sum(requests)::BIGINT AS requests
FROM cuts JOIN seconds ON total > taken_before AND total <= taken
GROUP BY ALL
