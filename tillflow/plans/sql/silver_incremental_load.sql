-- A row is appended if it is newer than all rows of earlier batches. The first bad amount among
-- such rows stays new for ever, so it blocks its own run and all later ones.
WITH waiting AS (
    SELECT * FROM {waiting_transactions}
), fresh AS (
    SELECT * FROM waiting w
    WHERE ts > (SELECT coalesce(max(e.ts), '-infinity') FROM waiting e
                WHERE e.txn_type = w.txn_type AND e.batch_no < w.batch_no)
)
SELECT id, merchant_id, txn_amount, status, txn_type, ts
FROM fresh WHERE batch_no < ALL (SELECT batch_no FROM fresh WHERE bad_amount)
