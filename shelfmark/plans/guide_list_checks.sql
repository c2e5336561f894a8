-- Distinct guide-list rows with copy counts and the pre-fetch checks.
WITH grouped AS (
    SELECT guide_id, guide_name, page_id, page_name, url, count(*) AS copies
    FROM guide_list
    GROUP BY guide_id, guide_name, page_id, page_name, url
), shared AS (
    SELECT page_id
    FROM (SELECT DISTINCT page_id, guide_id FROM guide_list)
    GROUP BY page_id
    HAVING count(*) > 1
), flagged AS (
    SELECT g.*,
           g.url IS NULL AS url_null,
           (g.guide_name IS NULL OR g.page_name IS NULL) AS name_null,
           coalesce(g.url <> regexp_replace(g.url, '^\s+|\s+$', '', 'g'), false) AS url_untrimmed,
           coalesce(NOT starts_with(lower(regexp_replace(g.url, '^\s+|\s+$', '', 'g')), 'https://'), false) AS not_https,
           coalesce(regexp_extract(regexp_replace(g.url, '^\s+|\s+$', '', 'g'), '://([^/?]*)', 1)
                    <> lower(regexp_extract(regexp_replace(g.url, '^\s+|\s+$', '', 'g'), '://([^/?]*)', 1)), false) AS host_upper,
           g.page_id IN (SELECT page_id FROM shared) AS shared_page
    FROM grouped g
)
SELECT *,
       copies = 1 AND NOT (url_null OR name_null OR url_untrimmed OR not_https OR host_upper OR shared_page) AS valid
FROM flagged
