-- The records that sound feeds offer, with the newest time that they offered in earlier polls.
WITH offered AS (
    SELECT r.*, first_mark
    FROM {page_records} r JOIN {poll_outcomes} USING (poll_no, source_name)
    WHERE outcome = 'ok' AND page_id IN (SELECT page_id FROM {read_pages})
), polls AS (
    SELECT source_name, poll_no,
           max(max(created_on)) OVER (PARTITION BY source_name ORDER BY poll_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM offered GROUP BY source_name, poll_no
)
SELECT * FROM offered JOIN polls USING (source_name, poll_no)
