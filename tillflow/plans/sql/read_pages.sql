-- The pages up to the end of their scan.
SELECT * EXCLUDE (elements) FROM {parsed_pages}
QUALIFY page_no <= coalesce(
    min(page_no) FILTER (record_count = 0 OR NOT has_next)
        OVER (PARTITION BY source_name, poll_no, endpoint_id),
    page_no)
