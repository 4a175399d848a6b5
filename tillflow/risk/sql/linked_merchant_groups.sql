WITH RECURSIVE links AS (
    SELECT DISTINCT a.merchant_id AS one, b.merchant_id AS other
    FROM bronze_accounts a JOIN bronze_accounts b USING (bank_code, account_no)
    WHERE a.merchant_id <> b.merchant_id
), reach(merchant_id, member) AS (
    SELECT merchant_id, merchant_id FROM bronze_accounts WHERE merchant_id IS NOT NULL
    UNION
    SELECT merchant_id, other FROM reach JOIN links ON one = member
)
SELECT merchant_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY merchant_id
