WITH shown AS (
    SELECT source_name, id, poll_no, max(record ->> '$.status') AS to_status
    FROM {page_records} WHERE source_name IN ('payin', 'payout') AND id IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT *, lag(to_status) OVER by_poll AS from_status
    FROM shown WINDOW by_poll AS (PARTITION BY source_name, id ORDER BY poll_no)
    QUALIFY row_number() OVER by_poll > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT source_name, poll_no, from_status, to_status, count(*) AS transactions
FROM changes GROUP BY ALL
