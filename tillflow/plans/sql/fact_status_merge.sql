WITH incoming AS (
    SELECT id, merchant_id, txn_amount, status, txn_type, ts
    FROM {bronze_transactions} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_type, id ORDER BY ts DESC,
        status DESC NULLS LAST, merchant_id DESC NULLS LAST, txn_amount DESC NULLS LAST) = 1
), stored AS (
    SELECT txn_type, id, max(ts) AS newest, count(*) AS copies FROM fact_transactions GROUP BY ALL
)
SELECT incoming.*, CASE WHEN copies IS NULL THEN 'insert' ELSE 'update' END AS action,
       coalesce(copies, 0) AS replaced_rows
FROM incoming LEFT JOIN stored USING (txn_type, id)
WHERE copies IS NULL OR ts > newest
