-- What approx_rolling_active_merchants estimates.
WITH active AS (
    SELECT DISTINCT txn_type, ts::DATE AS day, merchant_id FROM fact_transactions
    WHERE status = 'SUCCESS' AND merchant_id IS NOT NULL
)
SELECT d.txn_type, d.day,
       count(DISTINCT merchant_id) FILTER (a.day = d.day) AS active_1d,
       count(DISTINCT merchant_id) FILTER (a.day > d.day - 7) AS active_7d,
       count(DISTINCT merchant_id) AS active_30d
FROM (SELECT DISTINCT txn_type, day FROM active) d
JOIN active a ON a.txn_type = d.txn_type AND a.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
