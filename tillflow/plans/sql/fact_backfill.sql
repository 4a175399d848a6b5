SELECT id, merchant_id, txn_amount, status, txn_type, ts
FROM {bronze_transactions} b
WHERE NOT bad_amount
  AND ts <= (SELECT max(f.ts) FROM fact_transactions f WHERE f.txn_type = b.txn_type)
  AND NOT EXISTS (SELECT 1 FROM fact_transactions f
                  WHERE f.txn_type = b.txn_type AND f.ts = b.ts AND f.id IS NOT DISTINCT FROM b.id)
