-- Per URL of the fetch log: distinct attempts, the answer, success and fetch times.
WITH kept AS (
    SELECT url, attempt, status, content
    FROM (SELECT *, row_number() OVER (PARTITION BY url, attempt ORDER BY fetched_at DESC) AS rn
          FROM guide_fetches WHERE attempt BETWEEN 1 AND 6)
    WHERE rn = 1
), answers AS (
    SELECT url,
           arg_min(status, attempt) FILTER (WHERE status IS NOT NULL) AS status,
           arg_min(content, attempt) FILTER (WHERE status IS NOT NULL) AS content
    FROM kept GROUP BY url
), per_url AS (
    SELECT url, count(DISTINCT attempt) AS attempts,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM guide_fetches GROUP BY url
)
SELECT p.url, p.attempts, a.status,
       coalesce(a.status = 200 AND coalesce(a.content, '') <> '', false) AS succeeded,
       p.first_fetched_at, p.last_fetched_at
FROM per_url p LEFT JOIN answers a ON p.url = a.url
