WITH recorded AS (
    SELECT id AS merchant_id, make_timestamp(epoch_us(min(created_on))) AS since
    FROM bronze_merchants GROUP BY id
)
SELECT merchant_id,
       CASE WHEN merchant_id IS NULL THEN 'no_id'
            WHEN since IS NULL THEN 'unknown' ELSE 'before_record' END AS reason,
       count(*) AS txn_count,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM fact_transactions LEFT JOIN recorded USING (merchant_id)
WHERE since IS NULL OR ts < since GROUP BY ALL
