SELECT source_name, count(created_on) AS inserted,
       coalesce(max(created_on), mark) AS last_processed_ts
FROM {stored_marks} LEFT JOIN {newer_than_mark} USING (source_name)
GROUP BY source_name, mark
