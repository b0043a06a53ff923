-- The cleaned page table of existing pages from landed lookup responses.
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
), found AS (
    SELECT DISTINCT (rec->>'pageid')::BIGINT AS pageid, (rec->>'ns')::INTEGER AS ns, rec->>'title' AS title,
           rec->>'contentmodel' AS contentmodel, rec->>'pagelanguage' AS pagelanguage, rec->>'touched' AS touched,
           (rec->>'lastrevid')::BIGINT AS lastrevid, (rec->>'length')::BIGINT AS length, rec->>'fullurl' AS fullurl,
           rec->>'canonicalurl' AS canonicalurl, rec->>'editurl' AS editurl,
           CAST(to_json(from_json(rec->'revisions', '[{"revid":"BIGINT","parentid":"BIGINT","user":"VARCHAR","timestamp":"VARCHAR","comment":"VARCHAR"}]')) AS VARCHAR) AS revisions
    FROM recs WHERE NOT is_missing
), pages AS (
    SELECT pageid, ns, coalesce(title, '') AS title, coalesce(contentmodel, '') AS contentmodel,
           coalesce(pagelanguage, '') AS pagelanguage, coalesce(touched, '') AS touched, lastrevid, length,
           coalesce(fullurl, '') AS fullurl, coalesce(canonicalurl, '') AS canonicalurl, coalesce(editurl, '') AS editurl,
           coalesce(revisions, '') AS revisions
    FROM found
)
SELECT * FROM pages
