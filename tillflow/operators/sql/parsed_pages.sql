-- The landed pages with their envelopes read.
WITH checked AS (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END END AS page
    FROM feed_pages
), opened AS (
    SELECT *, CASE WHEN json_type(page, '$.data') = 'ARRAY'
                   THEN json_extract(page, '$.data[*]') ELSE [] END AS elements
    FROM checked
)
SELECT * EXCLUDE (body, page),
       page IS NOT NULL AS is_json_object,
       len(elements)::INT AS record_count,
       len([e FOR e IN elements IF list_contains(json_keys(e), 'created_on')])::INT
           AS records_with_key,
       coalesce((page -> '$.meta.hasNextPage')::VARCHAR = 'true', false) AS has_next
FROM opened
