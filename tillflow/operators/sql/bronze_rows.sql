-- The id and time of every row of the four bronze tables.
SELECT 'payin' AS source_name, id, created_on FROM bronze_payins
UNION ALL SELECT 'payout', id, created_on FROM bronze_payouts
UNION ALL SELECT 'merchant', id, created_on FROM bronze_merchants
UNION ALL SELECT 'account', id, created_on FROM bronze_accounts
