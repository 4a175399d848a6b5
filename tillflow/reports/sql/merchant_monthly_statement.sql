WITH settled AS (SELECT * FROM {settled_facts}),
lines AS (
    SELECT merchant_id, month
    FROM (SELECT merchant_id, min(month) AS first_month FROM settled GROUP BY ALL)
    JOIN (SELECT DISTINCT month FROM settled) ON month >= first_month
), monthly AS (
    SELECT merchant_id, month,
           coalesce(sum(amount) FILTER (txn_type = 'PAYIN'), 0) AS paid_in,
           coalesce(sum(amount) FILTER (txn_type = 'PAYOUT'), 0) AS paid_out,
           count(amount) AS txn_count
    FROM lines LEFT JOIN settled USING (merchant_id, month) GROUP BY ALL
)
SELECT merchant_id, month,
       sum(paid_in - paid_out) OVER by_month - paid_in + paid_out AS opening_balance,
       paid_in, paid_out, sum(paid_in - paid_out) OVER by_month AS closing_balance, txn_count
FROM monthly WINDOW by_month AS (PARTITION BY merchant_id ORDER BY month)
