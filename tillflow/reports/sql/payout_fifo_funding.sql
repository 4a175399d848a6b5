WITH stretches AS (
    SELECT *, sum(amount) OVER (PARTITION BY merchant_id, txn_type ORDER BY ts, id, amount
                                ROWS UNBOUNDED PRECEDING) AS upper_end,
           upper_end - amount AS lower_end
    FROM (SELECT DISTINCT * FROM {settled_facts} WHERE id IS NOT NULL AND txn_amount >= 0.01)
), payins AS (SELECT * FROM stretches WHERE txn_type = 'PAYIN'),
payouts AS (
    SELECT *, (SELECT coalesce(sum(i.amount), 0) FROM payins i WHERE i.merchant_id = o.merchant_id)
               AS taken_in
    FROM stretches o WHERE txn_type = 'PAYOUT'
)
SELECT o.merchant_id, o.id AS payout_id, o.ts AS payout_ts, i.id AS payin_id, i.ts AS payin_ts,
       least(o.upper_end, i.upper_end) - greatest(o.lower_end, i.lower_end) AS amount
FROM payouts o JOIN payins i
  ON i.merchant_id = o.merchant_id AND i.lower_end < o.upper_end AND o.lower_end < i.upper_end
UNION ALL
SELECT merchant_id, id, ts, NULL, NULL, upper_end - greatest(lower_end, taken_in)
FROM payouts WHERE upper_end > taken_in
