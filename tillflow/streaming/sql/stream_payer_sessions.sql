WITH paused AS (
    SELECT *, epoch_us(created_on) - epoch_us(lag(created_on) OVER in_order) > 1800000000
               AS after_break
    FROM bronze_payins WHERE payer_id IS NOT NULL AND merchant_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY payer_id, merchant_id ORDER BY created_on)
), numbered AS (
    SELECT *, count(*) FILTER (after_break)
               OVER (PARTITION BY payer_id, merchant_id ORDER BY created_on) AS session_no
    FROM paused
)
SELECT payer_id, merchant_id, min(created_on) AS session_start, max(created_on) AS last_attempt,
       count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       count(*) FILTER (status = 'SUCCESS') > 0 AS paid
FROM numbered GROUP BY payer_id, merchant_id, session_no
