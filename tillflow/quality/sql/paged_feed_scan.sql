WITH judged AS (
    SELECT source_name, poll_no, endpoint_id, page_no, record_count,
           CASE WHEN page_id IN {abandoned_pages} THEN 'http_error'
                WHEN NOT is_json_object THEN 'invalid_json'
                WHEN record_count = 0 THEN 'no_data'
                WHEN NOT has_next THEN 'last_page' END AS ending
    FROM {parsed_pages}
), bounded AS (
    SELECT *, coalesce(min(page_no) FILTER (ending IS NOT NULL) OVER whole, max(page_no) OVER whole)
               AS end_page_no
    FROM judged WINDOW whole AS (PARTITION BY source_name, poll_no, endpoint_id)
)
SELECT source_name, poll_no, endpoint_id,
       coalesce(max(ending) FILTER (page_no = end_page_no), 'unfinished') AS outcome,
       end_page_no,
       coalesce(sum(record_count) FILTER (
           page_no <= end_page_no AND ending IS DISTINCT FROM 'http_error'), 0)::BIGINT AS records,
       count(*) FILTER (page_no > end_page_no) AS stray_pages
FROM bounded GROUP BY source_name, poll_no, endpoint_id, end_page_no
