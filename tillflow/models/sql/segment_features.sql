-- The merchants that merchant_segments divides, with their features.
SELECT merchant_id, ln(count(*)) AS log_count, avg(ln(txn_amount)) AS mean_log_amount,
       count(*) FILTER (isodow(ts) > 5) / count(*) AS weekend_share,
       count(*) FILTER (status = 'FAILED') / count(*) AS failed_share
FROM fact_transactions
WHERE txn_type = 'PAYIN' AND merchant_id IS NOT NULL AND txn_amount >= 0.01 AND txn_amount < 1e12
GROUP BY merchant_id HAVING count(*) >= 10
