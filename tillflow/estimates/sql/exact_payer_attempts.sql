-- The attempts of every payer, of which approx_heavy_payers estimates the largest.
SELECT payer_id, count(*) AS attempts FROM bronze_payins WHERE payer_id IS NOT NULL GROUP BY ALL
