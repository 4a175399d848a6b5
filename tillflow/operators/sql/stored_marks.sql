-- The four feeds in load order, each with its stored mark or 1970-01-01.
SELECT source_name, place, coalesce(last_processed_ts, TIMESTAMPTZ '1970-01-01 00:00:00Z') AS mark
FROM (VALUES ('payin', 1), ('payout', 2), ('merchant', 3), ('account', 4)) feeds(source_name, place)
LEFT JOIN etl_watermark USING (source_name)
