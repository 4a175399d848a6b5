SELECT merchant_id,
       make_timestamptz(epoch_us(time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(earlier)))
           AS window_start,
       count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures
FROM {bronze_transactions}, (VALUES (0), (5), (10)) starts(earlier)
WHERE txn_type = 'PAYIN' AND merchant_id IS NOT NULL
GROUP BY ALL HAVING failures >= 5 AND 2 * failures > attempts
