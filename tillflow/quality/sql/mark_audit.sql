WITH feeds AS (
    SELECT source_name, mark AS stored_mark, make_timestamptz(epoch_us(ts)) AS newest_fact
    FROM {stored_marks} LEFT JOIN {latest_ts_or_epoch} ON txn_type = upper(source_name)
)
SELECT source_name, stored_mark,
       coalesce(max(created_on), TIMESTAMPTZ '1970-01-01 00:00:00Z') AS newest_bronze,
       newest_fact,
       CASE WHEN stored_mark < newest_bronze THEN 'behind'
            WHEN stored_mark = newest_bronze THEN 'equal' ELSE 'ahead' END AS state,
       count(*) FILTER (created_on > stored_mark) AS rows_past_mark,
       CASE WHEN newest_fact IS NOT NULL THEN count(*) FILTER (created_on > newest_fact) END
           AS backlog_rows
FROM feeds LEFT JOIN {bronze_rows} USING (source_name)
GROUP BY source_name, stored_mark, newest_fact
