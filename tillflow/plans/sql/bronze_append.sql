SELECT * FROM bronze_payouts
