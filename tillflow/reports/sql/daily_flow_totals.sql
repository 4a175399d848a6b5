WITH totals AS (
    SELECT ts::DATE AS day, txn_type,
           coalesce(nullif(upper(trim(status, ' ')), ''), 'UNKNOWN') AS status,
           count(*) AS txn_count, coalesce(sum(txn_amount), 0) AS total_amount,
           count(DISTINCT merchant_id) AS merchants
    FROM fact_transactions GROUP BY 1, 2, 3
)
SELECT *, txn_count / sum(txn_count) OVER (PARTITION BY day, txn_type) AS share_of_day FROM totals
