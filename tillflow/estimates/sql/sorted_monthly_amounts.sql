-- The amounts of which approx_amount_quantiles estimates the quantiles, in ascending order.
SELECT txn_type, date_trunc('month', ts)::DATE AS month, count(*) AS txn_count,
       list_sort(list(txn_amount)) AS amounts
FROM fact_transactions WHERE isfinite(txn_amount) GROUP BY ALL
