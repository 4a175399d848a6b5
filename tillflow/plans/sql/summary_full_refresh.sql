WITH transactions AS (
    SELECT merchant_id, txn_type, txn_amount FROM fact_transactions
    UNION ALL
    SELECT merchant_id, txn_type, txn_amount FROM {waiting_transactions} WHERE NOT bad_amount
)
SELECT name AS merchant_name, category, kyc_status,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout,
       count(*) AS txn_count
FROM transactions JOIN bronze_merchants ON id = merchant_id GROUP BY ALL
