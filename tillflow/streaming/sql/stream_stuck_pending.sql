WITH events AS (
    SELECT *, min(ts) FILTER (status = 'PENDING') OVER (PARTITION BY txn_type, id) AS pending_since
    FROM fact_transactions WHERE id IS NOT NULL
), waits AS (
    SELECT txn_type, id, pending_since,
           min(ts) FILTER (status <> 'PENDING' AND ts >= pending_since) AS resolved_at
    FROM events WHERE pending_since IS NOT NULL GROUP BY ALL
)
SELECT *, if(resolved_at IS NULL, 'open', 'resolved_late') AS state
FROM waits
WHERE coalesce(resolved_at, (SELECT max(ts) FROM fact_transactions))
      > pending_since + INTERVAL 24 HOUR
