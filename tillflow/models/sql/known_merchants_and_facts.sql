-- How many merchants and facts merchant_entity_resolution has to account for.
SELECT (SELECT count(DISTINCT id) FROM bronze_merchants) AS merchants, count(*) AS txn_count
FROM fact_transactions WHERE merchant_id IN (SELECT id FROM bronze_merchants)
