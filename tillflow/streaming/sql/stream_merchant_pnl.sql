SELECT merchant_name, category, kyc_status,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout,
       count(*) AS txn_count, max(ts) AS last_ts
FROM {join_merchants} GROUP BY ALL
