-- Each page with its shape and the elements of its record list.
SELECT *, CASE shape
    WHEN 'list' THEN json_extract(document, '$[*]')
    WHEN 'results' THEN json_extract(document, '$.results[*]')
    WHEN 'data' THEN json_extract(document, '$.data[*]')
    WHEN 'rows' THEN json_extract(document, '$.rows[*]')
    ELSE [] END AS elements
FROM (
    SELECT *, CASE
        WHEN document IS NULL THEN 'invalid'
        WHEN json_type(document) = 'ARRAY' THEN 'list'
        WHEN json_type(document, '$.results') = 'ARRAY' THEN 'results'
        WHEN json_type(document, '$.data') = 'ARRAY' THEN 'data'
        WHEN json_type(document, '$.rows') = 'ARRAY' THEN 'rows'
        ELSE 'no_list' END AS shape
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_pages)
)
