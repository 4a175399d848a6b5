WITH successful AS (
    SELECT txn_type, id, refund_of, max(TRY_CAST(trim(raw_amount) AS DECIMAL(38, 2))) AS amount
    FROM {bronze_transactions}
    WHERE status = 'SUCCESS' AND id IS NOT NULL AND abs(txn_amount) < 1e12 GROUP BY ALL
)
SELECT r.refund_of AS payin_id, count(*) AS refunds, sum(r.amount) AS refunded, p.amount AS paid,
       CASE WHEN paid IS NULL THEN 'no_payin' WHEN refunded < paid THEN 'partial'
            WHEN refunded = paid THEN 'full' ELSE 'over' END AS verdict
FROM successful r LEFT JOIN successful p ON p.txn_type = 'PAYIN' AND p.id = r.refund_of
WHERE r.refund_of IS NOT NULL GROUP BY r.refund_of, p.amount
