-- The bronze pay-ins and pay-outs with their amounts and times typed.
WITH both_directions AS (
    SELECT * RENAME (txn_amount AS raw_amount), 'PAYIN' AS txn_type FROM bronze_payins
    UNION ALL BY NAME
    SELECT * RENAME (txn_amount AS raw_amount), 'PAYOUT' AS txn_type FROM bronze_payouts
)
SELECT *,
       CASE WHEN regexp_full_match(raw_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(raw_amount AS DOUBLE))
            THEN TRY_CAST(raw_amount AS DOUBLE) END AS txn_amount,
       raw_amount IS NOT NULL AND txn_amount IS NULL AS bad_amount,
       make_timestamp(epoch_us(created_on)) AS ts
FROM both_directions
