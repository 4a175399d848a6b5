-- Walks down from the first attempts; whatever is never reached lies on or behind a loop.
WITH RECURSIVE attempts AS (
    SELECT id, min(retry_of) AS parent, count(*) FILTER (status = 'SUCCESS') > 0 AS paid
    FROM bronze_payins WHERE id IS NOT NULL GROUP BY id
), chains AS (
    SELECT id, if(parent IS NULL, 'complete', 'dangling') AS outcome,
           id AS root_id, 0 AS depth, paid
    FROM attempts WHERE parent IS NULL OR parent NOT IN (SELECT id FROM attempts)
    UNION ALL
    SELECT a.id, outcome, root_id, depth + 1, a.paid
    FROM attempts a JOIN chains c ON a.parent = c.id
), judged AS (
    SELECT *, bool_or(paid) OVER (PARTITION BY root_id) AS recovered FROM chains
)
SELECT id, coalesce(outcome, 'loop') AS outcome, root_id, depth, recovered
FROM attempts LEFT JOIN judged USING (id) WHERE parent IS NOT NULL
