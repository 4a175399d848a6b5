-- The facts with an exact amount, which is null for NaN and from 1e12 on.
SELECT *,
       CASE WHEN abs(txn_amount) < 1e12
            THEN TRY_CAST(txn_amount::VARCHAR AS DECIMAL(38, 2)) END AS amount,
       date_trunc('month', ts)::DATE AS month
FROM fact_transactions
