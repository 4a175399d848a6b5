SELECT txn_type, id, merchant_id, ts, amount,
       sum(amount) OVER (PARTITION BY txn_type
           ORDER BY ts, id NULLS FIRST, merchant_id NULLS FIRST, amount ROWS UNBOUNDED PRECEDING)
           AS running_total,
       ((running_total * 100)::HUGEINT // 1000000
           - ((running_total - amount) * 100)::HUGEINT // 1000000)::BIGINT AS picks
FROM {facts_in_cents} WHERE txn_amount >= 0.01 AND txn_amount < 1e12
QUALIFY picks > 0
