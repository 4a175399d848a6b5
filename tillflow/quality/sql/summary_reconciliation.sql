WITH weighted AS (
    SELECT txn_type, month, coalesce(amount, 0)::DECIMAL(18, 2) AS amount,
           (SELECT count(*) FROM bronze_merchants m WHERE m.id = f.merchant_id) AS n
    FROM {facts_in_cents} f
)
SELECT txn_type, month, count(*) AS fact_rows, count(*) FILTER (n = 0) AS orphan_rows,
       sum(greatest(n - 1, 0))::BIGINT AS extra_rows, sum(n)::BIGINT AS summary_rows,
       sum(amount) AS fact_amount, sum(if(n = 0, amount, 0)) AS orphan_amount,
       sum(amount * greatest(n - 1, 0)) AS extra_amount, sum(amount * n) AS summary_amount
FROM weighted GROUP BY ALL
