WITH tried AS (
    SELECT source_name, verdict, lag_micros,
           unnest([0, 300, 3600, 86400, 7 * 86400, 30 * 86400])::BIGINT AS lookback_seconds
    FROM {judged_records}
), reached AS (
    SELECT *, lag_micros <= lookback_seconds * 1000000 AS in_reach FROM tried
)
SELECT source_name, lookback_seconds,
       count(*) FILTER (verdict IN ('tie', 'late') AND in_reach) AS recovered,
       count(*) FILTER (verdict IN ('tie', 'late') AND NOT in_reach) AS still_lost,
       count(*) FILTER (verdict = 'seen' AND in_reach) AS reread
FROM reached GROUP BY ALL
