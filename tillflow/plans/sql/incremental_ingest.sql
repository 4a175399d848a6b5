WITH stored AS (
    SELECT * FROM {bronze_rows} UNION ALL BY NAME SELECT * FROM {bronze_incremental_ingest}
)
SELECT source_name, count(*) AS stored_rows, count(poll_no) AS inserted,
       coalesce(max(created_on) FILTER (poll_no IS NOT NULL), max(mark)) AS last_processed_ts
FROM stored JOIN {stored_marks} USING (source_name)
GROUP BY source_name
