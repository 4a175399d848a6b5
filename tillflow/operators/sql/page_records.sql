-- Every record on a valid page, with its id and its time.
WITH unpacked AS (
    SELECT page_id, source_name, poll_no, endpoint_id, page_no, has_next,
           generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record
    FROM {parsed_pages}
), split AS (
    SELECT *, regexp_extract(
        record ->> '$.created_on',
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)'
            || '(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$',
        ['day', 'minute', 'second', 'zone']) AS part
    FROM unpacked
)
SELECT * EXCLUDE (part),
       record ->> '$.id' AS id,
       TRY_CAST(nullif(part.day, '') || ' ' || coalesce(nullif(part.minute, ''), '00:00')
                || left(coalesce(nullif(part.second, ''), ':00'), 10)
                || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ) AS created_on,
       record ->> '$.txn_amount' AS raw_amount,
       CASE WHEN regexp_full_match(raw_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(raw_amount AS DOUBLE))
            THEN TRY_CAST(raw_amount AS DOUBLE) END AS txn_amount
FROM split
