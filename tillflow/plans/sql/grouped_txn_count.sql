SELECT merchant_name, category, kyc_status, count(*) AS txn_count FROM {join_merchants} GROUP BY ALL
