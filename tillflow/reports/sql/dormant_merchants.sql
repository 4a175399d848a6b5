WITH activity AS (
    SELECT merchant_id, first_recorded, count(ts) AS txn_count, max(ts) AS last_ts
    FROM (SELECT id AS merchant_id, min(created_on) AS first_recorded
          FROM bronze_merchants WHERE id IS NOT NULL GROUP BY id)
    LEFT JOIN fact_transactions USING (merchant_id) GROUP BY ALL
)
SELECT merchant_id, if(txn_count = 0, 'never', 'dormant') AS state,
       first_recorded, txn_count, last_ts,
       ((SELECT max(ts)::DATE FROM fact_transactions) - last_ts::DATE)::INT AS idle_days
FROM activity WHERE txn_count = 0 OR idle_days >= 90
