SELECT *, transitions / sum(transitions) OVER (PARTITION BY agency, from_status) AS share
FROM (
    SELECT agency, previous.status AS from_status, status AS to_status,
        count(*) AS transitions, count(DISTINCT unique_key) AS requests
    FROM request_versions
    WHERE previous IS NOT NULL AND status IS DISTINCT FROM previous.status
    GROUP BY ALL
)
