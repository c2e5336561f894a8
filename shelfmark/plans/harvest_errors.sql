-- Every harvest error envelope with where and when it happened.
SELECT endpoint, set_spec, harvested_at, page_no,
       error.code AS code, error.message AS message, error.url AS url
FROM oai_envelopes
WHERE error IS NOT NULL
