-- Records of each range's picked attempt, in chain order.
WITH resp AS (
    SELECT *,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
             WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' THEN 'unparseable'
             WHEN list_contains(json_keys(jb), 'error') THEN 'error'
             WHEN coalesce(json_type(jb, '$.query.recentchanges'), '') <> 'ARRAY' THEN 'shape' END AS reason,
        coalesce(json_type(jb, '$.continue') = 'OBJECT', false) AS has_cont
    FROM (SELECT *, CASE WHEN try(json_valid(body)) THEN body END AS jb FROM feed_pages)
), att AS (
    SELECT wiki, range_start, attempt, count(*) AS n, count(DISTINCT page_no) AS dn, min(page_no) AS mn,
           max(page_no) AS mx, count(*) FILTER (WHERE reason IS NOT NULL) AS bad,
           count(*) FILTER (WHERE has_cont) AS nc, min(page_no) FILTER (WHERE NOT has_cont) AS fnc
    FROM resp GROUP BY ALL
), picks AS (
    SELECT wiki, range_start, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
           max(attempt) FILTER (WHERE mn = 0 AND mx = n - 1 AND dn = n AND bad = 0 AND nc = n - 1 AND fnc = mx) AS picked
    FROM att GROUP BY ALL
), picked AS (
    SELECT r.* FROM resp r JOIN picks p ON r.wiki = p.wiki AND r.range_start = p.range_start AND r.attempt = p.picked
    WHERE r.reason IS NULL
)
SELECT wiki, range_start, page_no, CAST(pos AS INTEGER) AS pos, (rec->>'rcid')::BIGINT AS rcid,
       (rec->>'pageid')::BIGINT AS pageid, rec->>'timestamp' AS timestamp
FROM (SELECT wiki, range_start, page_no, unnest(json_extract(jb, '$.query.recentchanges[*]')) AS rec,
             unnest(range(CAST(json_array_length(jb, '$.query.recentchanges') AS BIGINT))) AS pos FROM picked)
