WITH timed AS (
    SELECT source_name, poll_no, created_on, mark AS first_mark,
           created_on > fetched_at + INTERVAL 1 HOUR AS is_future
    FROM {page_records}
    JOIN {stored_marks} USING (source_name)
    JOIN (SELECT page_id, fetched_at FROM feed_pages) USING (page_id)
), marked AS (
    SELECT *, greatest(first_mark, newest) AS mark, greatest(first_mark, newest_sound) AS sound_mark
    FROM timed t, LATERAL (
        SELECT max(e.created_on) AS newest,
               max(e.created_on) FILTER (NOT e.is_future) AS newest_sound
        FROM timed e WHERE e.source_name = t.source_name AND e.poll_no < t.poll_no)
)
SELECT source_name, poll_no,
       count(*) FILTER (is_future) AS future_records,
       max(created_on) FILTER (is_future) AS furthest_time,
       count(*) FILTER (NOT is_future AND created_on > sound_mark AND created_on <= mark)
           AS held_back_records
FROM marked GROUP BY source_name, poll_no
HAVING future_records + held_back_records > 0
