WITH latest AS (
    SELECT id AS merchant_id, category, kyc_status FROM bronze_merchants
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_on DESC, batch_no DESC,
        category DESC NULLS LAST, kyc_status DESC NULLS LAST) = 1
)
SELECT ['both', 'category', 'kyc', 'total'][grouping(category, kyc_status) + 1] AS level,
       category, kyc_status,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYIN'), 0) AS total_payin,
       coalesce(sum(txn_amount) FILTER (txn_type = 'PAYOUT'), 0) AS total_payout,
       count(*) AS txn_count, count(DISTINCT merchant_id) AS merchants
FROM fact_transactions JOIN latest USING (merchant_id)
GROUP BY CUBE (category, kyc_status) HAVING count(*) > 0
