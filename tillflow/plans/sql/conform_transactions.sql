SELECT id, merchant_id, txn_amount, status, txn_type, ts, bad_amount
FROM {bronze_transactions} WHERE txn_type = 'PAYIN'
