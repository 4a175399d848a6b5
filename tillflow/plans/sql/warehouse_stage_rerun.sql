-- A bad amount that refuses the first silver step is still new at the second, and refuses it too.
WITH waiting AS (
    SELECT *, batch_no = (SELECT min(batch_no) FROM (
        SELECT batch_no FROM {bronze_transactions} UNION ALL SELECT batch_no FROM bronze_merchants
    )) AS is_first
    FROM {waiting_transactions}
), fresh AS (
    SELECT *, CASE WHEN is_first THEN 2 ELSE 4 END AS from_step
    FROM waiting w
    WHERE is_first OR ts > (SELECT coalesce(max(e.ts), '-infinity') FROM waiting e
                            WHERE e.txn_type = w.txn_type AND e.is_first)
), facts AS (
    SELECT merchant_id, txn_type, txn_amount, 1 AS from_step FROM fact_transactions
    UNION ALL
    SELECT merchant_id, txn_type, txn_amount, from_step FROM fresh
    WHERE from_step < ALL (SELECT from_step FROM fresh WHERE bad_amount)
), pairs AS (
    SELECT f.* EXCLUDE (from_step), name, category, kyc_status,
           CASE WHEN m.batch_no <= ALL (SELECT batch_no FROM {bronze_transactions}
                                        UNION ALL SELECT batch_no FROM bronze_merchants)
                THEN from_step ELSE 4 END AS from_step
    FROM facts f JOIN bronze_merchants m ON m.id = f.merchant_id
), steps AS (
    SELECT *, (SELECT count(*) FROM facts WHERE from_step <= step_no) AS fact_rows,
           CASE WHEN stage = 'silver'
                     AND EXISTS (SELECT 1 FROM fresh WHERE bad_amount AND from_step <= step_no)
                THEN 'refused' ELSE 'ok' END AS outcome
    FROM (VALUES (1, 'gold', 1), (2, 'silver', 1), (3, 'gold', 3), (4, 'silver', 3), (5, 'gold', 5))
        drill(step_no, stage, rebuilt_in)
)
SELECT step_no, stage, outcome, fact_rows,
       count(DISTINCT (name, category, kyc_status)) FILTER (from_step IS NOT NULL) AS summary_rows,
       count(from_step) AS txn_count,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout
FROM steps LEFT JOIN pairs ON from_step <= rebuilt_in
GROUP BY ALL
