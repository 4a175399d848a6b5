WITH profiled(table_name, names) AS (
    VALUES ('bronze_payins', ['id', 'merchant_id', 'txn_amount', 'status', 'payer_id', 'pay_method',
                              'retry_of', 'note']),
           ('bronze_payouts', ['id', 'merchant_id', 'txn_amount', 'status', 'account_id',
                               'refund_of', 'note']),
           ('bronze_merchants', ['id', 'name', 'category', 'kyc_status']),
           ('bronze_accounts', ['id', 'merchant_id', 'bank_code', 'account_no'])
), stored(table_name, cells) AS (
    SELECT 'bronze_payins',
           [id, merchant_id, txn_amount, status, payer_id, pay_method, retry_of, note]
    FROM bronze_payins
    UNION ALL
    SELECT 'bronze_payouts', [id, merchant_id, txn_amount, status, account_id, refund_of, note]
    FROM bronze_payouts
    UNION ALL SELECT 'bronze_merchants', [id, name, category, kyc_status] FROM bronze_merchants
    UNION ALL SELECT 'bronze_accounts', [id, merchant_id, bank_code, account_no]
    FROM bronze_accounts
), by_cell AS (
    SELECT table_name, unnest(names) AS column_name, unnest(cells) AS cell,
           cells IS NOT NULL AS is_row
    FROM profiled LEFT JOIN stored USING (table_name)
)
SELECT table_name, column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell IS NULL) AS null_count,
       count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count,
       count(*) FILTER (replace(cell, ' ', '') <> '' AND (cell LIKE ' %' OR cell LIKE '% '))
           AS padded_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length
FROM by_cell GROUP BY ALL
