SELECT page_id, source_name, CASE WHEN record_count > 0 THEN records_with_key > 0 END AS has_column
FROM {parsed_pages}
