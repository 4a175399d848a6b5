WITH ranked AS (
    SELECT *, row_number() OVER (flow ORDER BY amount) AS place, count(*) OVER flow AS n
    FROM {facts_in_cents} WHERE merchant_id IS NOT NULL AND txn_amount >= 0.01 AND txn_amount < 1e12
    WINDOW flow AS (PARTITION BY merchant_id, txn_type)
)
SELECT id, merchant_id, txn_type, ts, amount,
       max(amount) FILTER (place = ceil(n / 4)) OVER flow AS q1,
       max(amount) FILTER (place = ceil(3 * n / 4)) OVER flow AS q3
FROM ranked WHERE n >= 20
WINDOW flow AS (PARTITION BY merchant_id, txn_type)
QUALIFY amount > q3 + 3 * (q3 - q1)
