-- Pages that lookups marked missing, with the responses that did so.
WITH resp AS (
    SELECT *,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
             WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'unparseable'
             WHEN list_contains(json_keys(jb), 'error') THEN 'error'
             WHEN coalesce(json_type(jb, '$.query.pages'), '') <> 'OBJECT' THEN 'shape' END AS reason
    FROM (SELECT *, CASE WHEN try(json_valid(body)) THEN body END AS jb FROM lookup_pages)
), entries AS (
    SELECT request_id, unnest(json_keys(p)) AS page_key, unnest(json_extract(p, '$.*')) AS rec
    FROM (SELECT request_id, json_extract(jb, '$.query.pages') AS p FROM resp WHERE reason IS NULL)
), recs AS (
    SELECT request_id, page_key, rec, list_contains(json_keys(rec), 'missing') AS is_missing FROM entries
)
SELECT (rec->>'pageid')::BIGINT AS pageid, count(DISTINCT request_id)::BIGINT AS responses
FROM recs WHERE is_missing AND rec->>'pageid' IS NOT NULL GROUP BY 1
