WITH statuses AS (
    SELECT id, make_timestamp(epoch_us(created_on)) AS since, kyc_status
    FROM bronze_merchants WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, created_on
        ORDER BY batch_no DESC, kyc_status DESC NULLS LAST) = 1
)
SELECT merchant_id, since IS NOT NULL AS registered, kyc_status,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout,
       count(*) AS txn_count
FROM fact_transactions f ASOF LEFT JOIN statuses s ON f.merchant_id = s.id AND f.ts >= s.since
GROUP BY ALL
