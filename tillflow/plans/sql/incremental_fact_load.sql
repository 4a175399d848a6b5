SELECT * FROM fact_transactions UNION ALL SELECT * FROM {silver_incremental_load}
