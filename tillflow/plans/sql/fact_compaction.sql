SELECT *, count(*) OVER (PARTITION BY txn_type, id) AS source_rows
FROM fact_transactions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_type, id ORDER BY ts DESC,
    status DESC NULLS LAST, merchant_id DESC NULLS LAST, txn_amount DESC NULLS LAST) = 1
UNION ALL
SELECT *, count(*) FROM fact_transactions WHERE id IS NULL GROUP BY ALL
