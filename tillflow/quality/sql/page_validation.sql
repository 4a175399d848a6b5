SELECT page_id, source_name,
       CASE WHEN NOT is_json_object THEN 'invalid_json' WHEN record_count = 0 THEN 'empty'
            WHEN records_with_key = 0 THEN 'missing_column' ELSE 'ok' END AS verdict,
       record_count AS records, records_with_key, has_next
FROM {parsed_pages}
