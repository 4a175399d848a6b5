SELECT * FROM fact_transactions WHERE txn_type = 'PAYOUT' AND ts > TIMESTAMP '2024-10-01'
