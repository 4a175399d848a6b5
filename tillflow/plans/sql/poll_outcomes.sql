-- Whether each feed of each poll loads, fails or is skipped after an earlier feed's failure.
WITH first_failure AS (
    SELECT poll_no, min(place) AS failed_place
    FROM {read_pages} JOIN {stored_marks} USING (source_name)
    WHERE NOT is_json_object OR (record_count > 0 AND records_with_key = 0)
    GROUP BY poll_no
)
SELECT poll_no, source_name, mark AS first_mark,
       CASE WHEN place = failed_place THEN 'failed'
            WHEN place > failed_place THEN 'skipped' ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT poll_no FROM feed_pages)
LEFT JOIN first_failure USING (poll_no), {stored_marks}
