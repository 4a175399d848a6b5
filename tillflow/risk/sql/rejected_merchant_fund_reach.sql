WITH RECURSIVE sources AS (
    SELECT DISTINCT id FROM bronze_merchants WHERE id IS NOT NULL
    QUALIFY kyc_status = 'REJECTED' AND created_on = max(created_on) OVER (PARTITION BY id)
), payments AS (
    SELECT DISTINCT p.merchant_id AS payer, a.merchant_id AS payee
    FROM bronze_payouts p JOIN bronze_accounts a ON a.id = p.account_id
    WHERE status = 'SUCCESS' AND p.merchant_id <> a.merchant_id
), reached(merchant_id, hops, source_id) USING KEY (merchant_id) AS (
    SELECT id, 0, id FROM sources
    UNION ALL
    SELECT payee, min(hops) + 1, min(source_id)
    FROM reached JOIN payments ON payer = merchant_id
    WHERE payee NOT IN (SELECT merchant_id FROM recurring.reached)
    GROUP BY payee
)
SELECT * FROM reached
