SELECT DISTINCT i.id AS payin_id, o.id AS payout_id,
       i.created_on AS paid_at, o.created_on AS refunded_at,
       (epoch_us(o.created_on) - epoch_us(i.created_on)) // 1000000 AS delay_seconds
FROM bronze_payins i JOIN bronze_payouts o ON o.refund_of = i.id
WHERE i.status = 'SUCCESS' AND o.status = 'SUCCESS' AND o.id IS NOT NULL
  AND epoch_us(o.created_on) - epoch_us(i.created_on) BETWEEN 0 AND 168 * 3600000000
