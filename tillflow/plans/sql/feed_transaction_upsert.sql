SELECT source_name, id, record ->> '$.merchant_id' AS merchant_id, txn_amount,
       record ->> '$.status' AS status, created_on,
       min(poll_no) OVER (PARTITION BY source_name, id) AS first_poll, poll_no AS last_poll
FROM {page_records}
WHERE source_name IN ('payin', 'payout') AND id IS NOT NULL AND created_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_name, id ORDER BY poll_no DESC, created_on DESC,
    status DESC NULLS LAST, merchant_id DESC NULLS LAST, txn_amount DESC NULLS LAST) = 1
