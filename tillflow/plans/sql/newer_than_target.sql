SELECT id, merchant_id, txn_amount, status, txn_type, ts FROM {waiting_transactions}
