SELECT id, merchant_id, txn_amount, status, txn_type, ts
FROM {bronze_transactions} WHERE NOT bad_amount
