WITH owners AS (
    SELECT id, created_on AS since, max(merchant_id) AS owner_id
    FROM bronze_accounts WHERE id IS NOT NULL GROUP BY ALL
), checked AS (
    SELECT p.id AS payout_id, merchant_id, account_id, created_on,
           CASE WHEN account_id NOT IN (SELECT id FROM owners) THEN 'unknown_account'
                WHEN since IS NULL THEN 'not_yet_registered'
                WHEN (owner_id = merchant_id) IS NOT TRUE THEN 'other_owner' END AS finding,
           owner_id
    FROM bronze_payouts p ASOF LEFT JOIN owners o ON p.account_id = o.id AND p.created_on >= o.since
    WHERE account_id IS NOT NULL
)
SELECT * FROM checked WHERE finding IS NOT NULL
