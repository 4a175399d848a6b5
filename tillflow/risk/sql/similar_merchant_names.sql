-- Two names are one edit apart if dropping the same position from both, or any position from one,
-- makes them equal. DuckDB's own edit distance counts bytes and not code points.
WITH names AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') AS spelling,
           count(DISTINCT id) AS merchants
    FROM bronze_merchants WHERE id IS NOT NULL AND spelling <> '' GROUP BY 1
), shortened AS (
    SELECT spelling, place, left(spelling, place - 1) || substr(spelling, place + 1) AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS place FROM names)
), pairs(name_a, name_b, distance) AS (
    SELECT a.spelling, b.spelling, 1
    FROM shortened a JOIN shortened b USING (place, rest) WHERE a.spelling < b.spelling
    UNION
    SELECT least(spelling, rest), greatest(spelling, rest), 1
    FROM shortened WHERE rest IN (SELECT spelling FROM names)
    UNION
    SELECT spelling, spelling, 0 FROM names WHERE merchants > 1
)
SELECT pairs.*, a.merchants AS merchants_a, b.merchants AS merchants_b
FROM pairs JOIN names a ON a.spelling = name_a JOIN names b ON b.spelling = name_b
