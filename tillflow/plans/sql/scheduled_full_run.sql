WITH loaded AS (
    SELECT * FROM {offered_records}
    WHERE created_on > greatest(TIMESTAMPTZ '1970-01-01 00:00:00Z', newest_before)
), sound_polls AS (
    SELECT poll_no FROM {poll_outcomes} GROUP BY poll_no HAVING bool_and(outcome = 'ok')
), blocking AS (
    SELECT poll_no FROM loaded
    WHERE source_name IN ('payin', 'payout') AND raw_amount IS NOT NULL AND txn_amount IS NULL
), refreshed AS (
    SELECT * FROM loaded
    WHERE poll_no <= (SELECT max(poll_no) FROM sound_polls
                      WHERE poll_no < ALL (SELECT poll_no FROM blocking))
)
SELECT m.record ->> '$.name' AS merchant_name,
       m.record ->> '$.category' AS category,
       m.record ->> '$.kyc_status' AS kyc_status,
       coalesce(sum(t.txn_amount) FILTER (t.source_name = 'payin'), 0) AS total_payin,
       coalesce(sum(t.txn_amount) FILTER (t.source_name = 'payout'), 0) AS total_payout,
       count(*) AS txn_count
FROM refreshed t JOIN refreshed m ON m.id = (t.record ->> '$.merchant_id')
WHERE t.source_name IN ('payin', 'payout') AND m.source_name = 'merchant'
GROUP BY 1, 2, 3
