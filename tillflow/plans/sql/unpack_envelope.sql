SELECT source_name, poll_no, endpoint_id, page_no, has_next, record_no, id FROM {page_records}
