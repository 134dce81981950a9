WITH daily AS (SELECT complaint_type, request_date, count(*) AS count FROM dated_requests GROUP BY ALL),
baselines AS (
    SELECT today.*, coalesce(sum(before.count), 0) AS total, coalesce(sum(before.count * before.count), 0) AS squares
    FROM daily today LEFT JOIN daily before
        ON before.complaint_type IS NOT DISTINCT FROM today.complaint_type
        AND today.request_date - before.request_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    complaint_type, request_date, count,
    total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM baselines
WHERE request_date - (SELECT min(request_date) FROM daily) >= 28 AND count >= 5
    AND 28 * count > total AND (28 * count - total) * (28 * count - total) > 9 * (28 * squares - total * total)
