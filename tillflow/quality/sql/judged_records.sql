-- Every record of the four feeds, with the mark of its poll and what that mark makes of it.
WITH timed AS (
    SELECT source_name, poll_no, id, created_on, mark AS first_mark
    FROM {page_records} JOIN {stored_marks} USING (source_name)
), marked AS (
    SELECT *,
           greatest(first_mark, (SELECT max(e.created_on) FROM timed e
               WHERE e.source_name = t.source_name AND e.poll_no < t.poll_no)) AS mark,
           min(poll_no) OVER (PARTITION BY source_name, id) AS first_poll
    FROM timed t
)
SELECT *, epoch_us(mark) - epoch_us(created_on) AS lag_micros,
       CASE WHEN created_on IS NULL THEN 'bad_time'
            WHEN created_on > mark THEN 'loaded'
            WHEN id IS NOT NULL AND (first_poll < poll_no OR EXISTS (
                SELECT 1 FROM {bronze_rows} b
                WHERE b.source_name = marked.source_name AND b.id = marked.id)) THEN 'seen'
            WHEN created_on = mark THEN 'tie' ELSE 'late' END AS verdict
FROM marked
