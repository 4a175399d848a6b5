SELECT id, raw_amount, txn_amount, created_on, ts,
       CASE WHEN NOT bad_amount THEN NULL
            WHEN trim(raw_amount, ' ') = '' THEN 'empty_amount'
            WHEN regexp_full_match(raw_amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN 'amount_out_of_range'
            ELSE 'amount_not_a_number' END AS refusal
FROM {bronze_transactions} WHERE txn_type = 'PAYOUT'
