WITH cohorts AS (
    SELECT id AS merchant_id,
           date_trunc('month', make_timestamp(epoch_us(min(created_on))))::DATE AS cohort
    FROM bronze_merchants WHERE id IS NOT NULL GROUP BY id
), trading AS (
    SELECT DISTINCT merchant_id, month, true AS traded
    FROM {facts_in_cents} WHERE txn_type = 'PAYIN' AND status = 'SUCCESS'
)
SELECT cohort, month, count(*) AS cohort_size, count(traded) AS active,
       count(traded) / count(*) AS retention
FROM cohorts
JOIN (SELECT DISTINCT month FROM {facts_in_cents}) ON month >= cohort
LEFT JOIN trading USING (merchant_id, month)
GROUP BY ALL
