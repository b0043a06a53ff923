-- Ranges of the span without a complete scan, and where to resume them.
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
, ranges AS (
    SELECT w.wiki, g.s AS range_start, least(g.s + INTERVAL 1 HOUR, TIMESTAMP '2025-03-16 23:59:59') AS range_end
    FROM (SELECT DISTINCT wiki FROM feed_pages) w,
         (SELECT unnest(generate_series(TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-03-16 23:00:00', INTERVAL 1 HOUR)) AS s) g
), last AS (
    SELECT wiki, range_start, reason IS NULL AND has_cont AS stopped, json_extract_string(jb, '$.continue.rccontinue') AS rc
    FROM resp QUALIFY row_number() OVER (PARTITION BY wiki, range_start ORDER BY attempt DESC, page_no DESC) = 1
)
SELECT r.wiki, r.range_start, r.range_end, coalesce(p.attempts, 0) AS attempts,
       CASE WHEN p.attempts IS NULL THEN 'unscanned' WHEN l.stopped THEN 'stopped' ELSE 'failed' END AS state,
       CASE WHEN l.stopped THEN l.rc END AS resume_from
FROM ranges r LEFT JOIN picks p ON r.wiki = p.wiki AND r.range_start = p.range_start
LEFT JOIN last l ON r.wiki = l.wiki AND r.range_start = l.range_start
WHERE p.picked IS NULL
