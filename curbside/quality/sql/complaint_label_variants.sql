-- DuckDB's levenshtein counts bytes, so the edit is looked for by comparing what is left around one position.
WITH labels AS (
    SELECT
        complaint_type, count(*) AS requests,
        regexp_replace(
            translate(complaint_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        ) AS folded,
        regexp_replace(complaint_type, '[^0-9]', '', 'g') AS digits
    FROM service_requests WHERE complaint_type != '' GROUP BY complaint_type
)
SELECT a.complaint_type, a.requests, b.complaint_type AS usual_label, b.requests AS usual_requests
FROM labels a JOIN labels b ON a.digits = b.digits
WHERE abs(length(a.folded) - length(b.folded)) <= 1 AND list_bool_or([
    left(a.folded, place) = left(b.folded, place)
    AND substr(a.folded, place + 1 + (length(a.folded) >= length(b.folded))::INT)
        = substr(b.folded, place + 1 + (length(b.folded) >= length(a.folded))::INT)
    FOR place IN range(length(a.folded) + 1)
])
QUALIFY row_number() OVER (PARTITION BY a.complaint_type ORDER BY b.requests DESC, b.complaint_type) = 1
