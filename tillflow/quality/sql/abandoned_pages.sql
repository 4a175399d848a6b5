-- The pages on which a client with three retries gives up.
SELECT page_id FROM feed_pages
WHERE len(failed_requests) > 3
   OR len([r FOR r IN failed_requests IF NOT coalesce(
           r.http_status IN (0, 500, 502, 503, 504)
           OR (r.http_status IN (413, 429) AND r.retry_after IS NOT NULL), false)]) > 0
