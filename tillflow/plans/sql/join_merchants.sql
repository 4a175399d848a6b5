SELECT f.*, m.name AS merchant_name, m.category, m.kyc_status
FROM fact_transactions f JOIN bronze_merchants m ON m.id = f.merchant_id
