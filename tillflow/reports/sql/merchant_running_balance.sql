SELECT merchant_id, id, txn_type, ts, signed_amount,
       sum(signed_amount) OVER (PARTITION BY merchant_id ORDER BY ts) AS balance,
       txn_type = 'PAYOUT' AND balance < 0 AS overdrawn
FROM {settled_facts}
