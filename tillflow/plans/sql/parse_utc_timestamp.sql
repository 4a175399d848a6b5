SELECT page_id, record_no, source_name, record ->> '$.created_on' AS sent, created_on
FROM {page_records}
