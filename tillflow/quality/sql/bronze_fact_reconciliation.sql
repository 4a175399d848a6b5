-- The n-th copy of a bronze row is loaded if the facts hold at least n rows like it.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, merchant_id, txn_amount, status, txn_type, ts, bad_amount) AS copy_no
    FROM {bronze_transactions}
), stored AS (
    SELECT *, count(*) AS copies FROM fact_transactions GROUP BY ALL
), judged AS (
    SELECT b.txn_type, b.ts::DATE AS day,
           CASE WHEN bad_amount THEN 'bad'
                WHEN copy_no <= copies THEN 'loaded'
                WHEN b.ts > (SELECT coalesce(max(ts), TIMESTAMP '1970-01-01')
                             FROM fact_transactions WHERE txn_type = b.txn_type) THEN 'waiting'
                ELSE 'missing' END AS fate
    FROM numbered b
    LEFT JOIN stored f
      ON f.txn_type = b.txn_type AND f.ts = b.ts
     AND f.id IS NOT DISTINCT FROM b.id AND f.merchant_id IS NOT DISTINCT FROM b.merchant_id
     AND f.txn_amount IS NOT DISTINCT FROM b.txn_amount AND f.status IS NOT DISTINCT FROM b.status
)
SELECT txn_type, day, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       count(*) FILTER (fate = 'waiting') AS waiting_rows,
       count(*) FILTER (fate = 'missing') AS missing_rows,
       count(*) FILTER (fate = 'bad') AS bad_amount_rows
FROM judged GROUP BY ALL
