-- The bronze transactions after the latest fact of their own direction.
SELECT * FROM {bronze_transactions} b
WHERE ts > (SELECT coalesce(max(f.ts), TIMESTAMP '1970-01-01')
            FROM fact_transactions f WHERE f.txn_type = b.txn_type)
