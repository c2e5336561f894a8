-- Every guide-list row with the outcome of replaying its URL's fetch log.
WITH kept AS (
    SELECT url, attempt, status, content, error
    FROM (SELECT *, row_number() OVER (PARTITION BY url, attempt ORDER BY fetched_at DESC) AS rn
          FROM guide_fetches WHERE attempt BETWEEN 1 AND 6)
    WHERE rn = 1
), answers AS (
    SELECT url,
           arg_min(status, attempt) FILTER (WHERE status IS NOT NULL) AS status,
           arg_min(content, attempt) FILTER (WHERE status IS NOT NULL) AS content,
           arg_max(error, attempt) AS last_error,
           count(*) FILTER (WHERE status IS NOT NULL) AS answered
    FROM kept GROUP BY url
), logged AS (
    SELECT DISTINCT url FROM guide_fetches
)
SELECT l.guide_id, l.guide_name, l.page_id, l.page_name, l.url,
       a.status,
       CASE WHEN a.status = 200 THEN a.content END AS content,
       CASE WHEN l.url IS NULL THEN 'url is NULL'
            WHEN g.url IS NULL THEN 'url has no fetch result'
            WHEN coalesce(a.answered, 0) = 0
                THEN 'no answer after all attempts: ' || coalesce(a.last_error, 'connection failed')
       END AS error
FROM guide_list l
LEFT JOIN logged g ON l.url = g.url
LEFT JOIN answers a ON l.url = a.url
