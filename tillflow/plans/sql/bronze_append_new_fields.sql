SELECT poll_no, id,
       CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags,
       record ->> '$.note' AS note,
       record ->> '$.device.kind' AS device_kind,
       record ->> '$.device.geo.country' AS device_geo_country,
       CASE WHEN json_type(record, '$.device.geo.zone') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND TRY_CAST(record ->> '$.device.geo.zone' AS DOUBLE) % 1 = 0
            THEN TRY_CAST(record ->> '$.device.geo.zone' AS BIGINT) END AS device_geo_zone,
       CASE WHEN json_type(record, '$.risk.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(record ->> '$.risk.score' AS DOUBLE) END AS risk_score
FROM {page_records} WHERE source_name = 'payin'
UNION ALL BY NAME
SELECT id, tags, note FROM bronze_payins
