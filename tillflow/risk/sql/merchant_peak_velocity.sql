WITH spans AS (
    SELECT merchant_id, txn_type, count(*) OVER last_day AS peak_count, ts AS peak_end,
           sum(coalesce(amount, 0)) OVER last_day AS peak_amount,
           count(*) OVER (PARTITION BY merchant_id, txn_type) AS txn_count
    FROM {facts_in_cents} WHERE merchant_id IS NOT NULL
    WINDOW last_day AS (PARTITION BY merchant_id, txn_type ORDER BY epoch_us(ts)
                        RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
)
SELECT * FROM spans
QUALIFY row_number() OVER (
    PARTITION BY merchant_id, txn_type ORDER BY peak_count DESC, peak_end) = 1
