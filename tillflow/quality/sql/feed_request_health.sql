WITH pages AS (
    SELECT *, page_id IN {abandoned_pages} AS abandoned FROM feed_pages
), answers AS (
    SELECT source_name, endpoint_id, page_id, abandoned, answer, try_no
    FROM pages
    LEFT JOIN (SELECT page_id, unnest(failed_requests) AS answer,
                      generate_subscripts(failed_requests, 1) AS try_no
               FROM feed_pages) USING (page_id)
)
SELECT source_name, endpoint_id,
       count(DISTINCT page_id) AS pages,
       count(try_no) AS failed_requests,
       count(*) FILTER (answer.http_status = 0) AS unanswered,
       count(*) FILTER (answer.http_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (answer.http_status IN (413, 429)) AS throttled,
       count(DISTINCT page_id) FILTER (abandoned) AS abandoned_pages,
       coalesce(sum(coalesce(nullif(answer.retry_after, 0), [0, 4, 8][try_no]))
                    FILTER (NOT abandoned), 0)::DOUBLE AS waited_seconds
FROM answers GROUP BY ALL
