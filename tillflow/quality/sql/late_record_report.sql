SELECT source_name, poll_no, verdict, count(*) AS records,
       max(lag_micros // 1000000) FILTER (verdict = 'late') AS max_lag_seconds
FROM {judged_records} GROUP BY ALL
