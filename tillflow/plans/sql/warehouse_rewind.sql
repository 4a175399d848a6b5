WITH bronze AS (
    SELECT source_name, max(created_on) FILTER (stays) AS newest,
           count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS removed
    FROM (SELECT *, created_on <= TIMESTAMPTZ '2024-12-15 00:00:00Z' AS stays FROM {bronze_rows})
    GROUP BY source_name
), facts AS (
    SELECT *, ts <= TIMESTAMP '2024-12-15' AS stays FROM fact_transactions
), directions AS (
    SELECT lower(kind) AS source_name,
           (SELECT count(*) FROM facts WHERE txn_type = kind AND stays) AS facts_kept,
           (SELECT count(*) FROM facts WHERE txn_type = kind AND NOT stays) AS facts_removed,
           (SELECT coalesce(sum(txn_amount), 0)
            FROM facts JOIN bronze_merchants m ON m.id = merchant_id
            WHERE txn_type = kind AND stays AND created_on <= TIMESTAMPTZ '2024-12-15 00:00:00Z')
               AS summary_total
    FROM (VALUES ('PAYIN'), ('PAYOUT')) kinds(kind)
)
SELECT source_name, last_processed_ts AS old_mark,
       coalesce(newest, TIMESTAMPTZ '1970-01-01 00:00:00Z') AS new_mark,
       coalesce(kept, 0) AS bronze_kept, coalesce(removed, 0) AS bronze_removed,
       facts_kept, facts_removed, summary_total
FROM {stored_marks}
LEFT JOIN etl_watermark USING (source_name)
LEFT JOIN bronze USING (source_name)
LEFT JOIN directions USING (source_name)
