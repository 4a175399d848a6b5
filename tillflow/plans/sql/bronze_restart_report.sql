SELECT poll_no, source_name, outcome, count(created_on) AS inserted,
       greatest(first_mark, max(max(created_on)) OVER (PARTITION BY source_name ORDER BY poll_no))
           AS last_processed_ts
FROM {poll_outcomes} LEFT JOIN {bronze_incremental_ingest} USING (poll_no, source_name)
GROUP BY poll_no, source_name, outcome, first_mark
