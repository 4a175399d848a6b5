-- Rebuilds the whole summary for every batch, and keeps the rows that differ from the batch before.
WITH batches AS (
    SELECT batch_no FROM bronze_payins UNION SELECT batch_no FROM bronze_payouts
    UNION SELECT batch_no FROM bronze_merchants
), transactions AS (
    SELECT merchant_id, txn_type, txn_amount, batch_no FROM {waiting_transactions}
    UNION ALL
    SELECT merchant_id, txn_type, txn_amount, (SELECT min(batch_no) FROM batches)
    FROM fact_transactions
), states AS (
    SELECT b.batch_no, name AS merchant_name, category, kyc_status,
           coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
           coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout,
           count(*) AS txn_count
    FROM transactions t
    JOIN bronze_merchants m ON m.id = t.merchant_id
    JOIN batches b ON b.batch_no >= greatest(t.batch_no, m.batch_no)
    GROUP BY ALL
)
SELECT *, lag(txn_count) OVER by_batch IS NULL AS is_new
FROM states
WINDOW by_batch AS (PARTITION BY merchant_name, category, kyc_status ORDER BY batch_no)
QUALIFY txn_count IS DISTINCT FROM lag(txn_count) OVER by_batch
