SELECT txn_type, coalesce(max(ts), TIMESTAMP '1970-01-01') AS ts
FROM (VALUES ('PAYIN'), ('PAYOUT')) directions(txn_type)
LEFT JOIN fact_transactions USING (txn_type)
GROUP BY txn_type
