SELECT id, merchant_id, txn_amount, status, txn_type, ts, raw_amount, bad_amount AS quarantined
FROM {waiting_transactions}
