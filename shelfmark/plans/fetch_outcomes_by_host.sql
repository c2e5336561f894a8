-- Fetch outcome classes per lower-cased web host, counting distinct URL strings.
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
), urls AS (
    SELECT DISTINCT url FROM guide_fetches
), classed AS (
    SELECT lower(regexp_extract(regexp_replace(u.url, '^\s+|\s+$', '', 'g'), '://([^/?]*)', 1)) AS host,
           CASE WHEN a.status IS NULL THEN 'failed'
                WHEN a.status = 200 AND coalesce(a.content, '') <> '' THEN 'ok'
                WHEN a.status = 200 THEN 'empty'
                WHEN a.status BETWEEN 300 AND 399 THEN 'redirect'
                WHEN a.status BETWEEN 400 AND 499 THEN 'client_error'
                WHEN a.status BETWEEN 500 AND 599 THEN 'server_error'
                ELSE 'other' END AS outcome
    FROM urls u LEFT JOIN answers a ON u.url = a.url
)
SELECT host, outcome, count(*) AS urls FROM classed GROUP BY host, outcome
