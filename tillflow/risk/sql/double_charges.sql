WITH charges AS (
    SELECT id, payer_id, merchant_id, txn_amount, min(created_on) AS created_on
    FROM {bronze_transactions}
    WHERE txn_type = 'PAYIN' AND status = 'SUCCESS' AND id IS NOT NULL AND payer_id IS NOT NULL
      AND merchant_id IS NOT NULL AND txn_amount IS NOT NULL
    GROUP BY ALL
)
SELECT id, lag(id) OVER in_order AS previous_id, payer_id, merchant_id, txn_amount, created_on,
       lag(created_on) OVER in_order AS previous_created_on
FROM charges
WINDOW in_order AS (PARTITION BY payer_id, merchant_id, txn_amount ORDER BY created_on, id)
QUALIFY epoch_us(created_on) - epoch_us(previous_created_on) <= 300000000
