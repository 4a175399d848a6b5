SELECT source_name, poll_no, id, created_on
FROM {offered_records}
WHERE created_on > greatest(first_mark, newest_before)
