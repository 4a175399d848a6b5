SELECT merchant_id,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout,
       count(*) AS txn_count
FROM fact_transactions GROUP BY merchant_id
