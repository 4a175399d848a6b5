-- What approx_distinct_payers estimates.
SELECT merchant_id, count(*) AS payin_rows, count(DISTINCT payer_id) AS payers
FROM bronze_payins WHERE merchant_id IS NOT NULL GROUP BY ALL
