-- The latest row of every merchant id.
SELECT id AS merchant_id, name, category, kyc_status
FROM bronze_merchants WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_on DESC, batch_no DESC,
    name DESC NULLS LAST, category DESC NULLS LAST, kyc_status DESC NULLS LAST) = 1
