WITH one_per_time AS (
    SELECT * FROM bronze_merchants WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, created_on ORDER BY batch_no DESC,
        name DESC NULLS LAST, category DESC NULLS LAST, kyc_status DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM one_per_time
    QUALIFY [name, category, kyc_status] IS DISTINCT FROM
        lag([name, category, kyc_status]) OVER (PARTITION BY id ORDER BY created_on)
)
SELECT id AS merchant_id, (row_number() OVER by_time)::INT AS version_no,
       name, category, kyc_status,
       created_on AS valid_from, lead(created_on) OVER by_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes WINDOW by_time AS (PARTITION BY id ORDER BY created_on)
