WITH states AS (
    SELECT id AS merchant_id, record ->> '$.name' AS name, record ->> '$.category' AS category,
           record ->> '$.kyc_status' AS kyc_status, poll_no
    FROM {page_records} WHERE source_name = 'merchant' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, poll_no
        ORDER BY name DESC NULLS LAST, category DESC NULLS LAST, kyc_status DESC NULLS LAST) = 1
    UNION ALL
    SELECT *, NULL FROM {current_merchants}
), compared AS (
    SELECT *, [name, category, kyc_status] IS DISTINCT FROM lag([name, category, kyc_status])
               OVER (PARTITION BY merchant_id ORDER BY poll_no NULLS FIRST) AS changed
    FROM states
)
SELECT merchant_id, name, category, kyc_status,
       max(poll_no) FILTER (changed) OVER (PARTITION BY merchant_id) AS changed_in_poll
FROM compared
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY poll_no DESC NULLS LAST) = 1
