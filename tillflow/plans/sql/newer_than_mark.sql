SELECT page_id, record_no, source_name, created_on
FROM {page_records} JOIN {stored_marks} USING (source_name)
WHERE created_on > mark
