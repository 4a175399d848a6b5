SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, txn_type, count(*) AS txn_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       coalesce(sum(txn_amount), 0) AS total_amount
FROM fact_transactions GROUP BY ALL
