-- Each category's mean pay-ins per day before the held-out weeks: the forecast to beat.
WITH past AS (
    SELECT category, ts::DATE AS day
    FROM fact_transactions
    JOIN (SELECT id, max((created_on, batch_no, category))[3] AS category
          FROM bronze_merchants GROUP BY id) m ON m.id = merchant_id
    WHERE txn_type = 'PAYIN' AND ts::DATE <= (SELECT max(ts)::DATE - 28 FROM fact_transactions)
)
SELECT category, count(*) / (SELECT count(DISTINCT day) FROM past) AS mean_payins
FROM past GROUP BY category
