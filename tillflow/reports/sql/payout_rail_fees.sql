WITH sent AS (
    SELECT *, record ->> '$.status' AS status, record ->> '$.rail.name' AS rail,
           CASE WHEN json_type(record, '$.rail.fee.cents') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (record ->> '$.rail.fee.cents')::DOUBLE END AS fee,
           CASE WHEN fee = floor(fee) THEN TRY_CAST(fee AS BIGINT) END AS fee_cents
    FROM {page_records} WHERE source_name = 'payout'
), latest AS (
    SELECT * FROM sent
    QUALIFY row_number() OVER (PARTITION BY id, CASE WHEN id IS NULL
            THEN (record ->> '$.merchant_id', record ->> '$.created_on', raw_amount) END
        ORDER BY poll_no DESC, status DESC NULLS LAST,
        record ->> '$.created_on' DESC NULLS LAST, raw_amount DESC NULLS LAST,
        rail DESC NULLS LAST, fee_cents DESC NULLS LAST) = 1
)
SELECT make_timestamp(epoch_us(created_on))::DATE AS day, rail, count(*) AS payouts,
       coalesce(sum(TRY_CAST(txn_amount::VARCHAR AS DECIMAL(38, 2))), 0) AS paid_out,
       (coalesce(sum(fee_cents), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS fees,
       count(*) FILTER (TRY_CAST(txn_amount::VARCHAR AS DECIMAL(38, 2)) IS NULL) AS without_amount,
       count(*) FILTER (fee_cents IS NULL) AS without_fee
FROM latest WHERE status = 'SUCCESS' GROUP BY ALL
