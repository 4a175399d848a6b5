WITH sided AS (
    SELECT *, ts < max(ts) OVER (PARTITION BY txn_type) - INTERVAL 90 DAYS AS is_archived
    FROM fact_transactions
)
SELECT merchant_id, txn_type,
       count(*) FILTER (is_archived) AS archived_rows,
       coalesce(sum(txn_amount) FILTER (is_archived), 0) AS archived_amount,
       count(*) FILTER (NOT is_archived) AS live_rows,
       coalesce(sum(txn_amount) FILTER (NOT is_archived), 0) AS live_amount
FROM sided GROUP BY ALL
