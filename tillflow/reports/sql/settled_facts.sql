-- The facts that count towards a merchant's balance.
SELECT *, if(txn_type = 'PAYIN', amount, -amount) AS signed_amount
FROM {facts_in_cents}
WHERE txn_type IN ('PAYIN', 'PAYOUT') AND status = 'SUCCESS'
  AND merchant_id IS NOT NULL AND amount IS NOT NULL
