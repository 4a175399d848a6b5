WITH latest AS (
    SELECT id AS merchant_id, category, name AS merchant_name FROM bronze_merchants
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_on DESC, batch_no DESC,
        category DESC NULLS LAST, name DESC NULLS LAST) = 1
), volumes AS (
    SELECT month, category, merchant_id, merchant_name, sum(amount) AS volume
    FROM {facts_in_cents} JOIN latest USING (merchant_id)
    WHERE txn_type = 'PAYIN' AND status = 'SUCCESS' AND txn_amount >= 0.01 AND txn_amount < 1e12
    GROUP BY ALL
)
SELECT month, category,
       row_number() OVER (PARTITION BY month, category ORDER BY volume DESC, merchant_id)::INT
           AS place,
       merchant_id, merchant_name, volume,
       volume::DOUBLE / sum(volume) OVER (PARTITION BY month, category)::DOUBLE AS share
FROM volumes QUALIFY place <= 10
