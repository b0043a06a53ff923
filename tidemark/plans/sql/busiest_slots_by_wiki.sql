-- Each wiki's busiest 15-minute slots over its loaded changes.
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
), recs AS (
    SELECT wiki, unnest(json_extract(jb, '$.query.recentchanges[*]')) AS rec FROM picked
), flat AS (
    SELECT DISTINCT wiki, (rec->>'rcid')::BIGINT AS rcid, rec->>'type' AS type, (rec->>'ns')::INTEGER AS ns, rec->>'title' AS title,
           (rec->>'pageid')::BIGINT AS pageid, (rec->>'revid')::BIGINT AS revid, (rec->>'old_revid')::BIGINT AS old_revid,
           rec->>'user' AS "user", (rec->>'userid')::BIGINT AS userid,
           list_contains(json_keys(rec), 'bot') AS bot, list_contains(json_keys(rec), 'minor') AS minor,
           list_contains(json_keys(rec), 'new') AS new, list_contains(json_keys(rec), 'anon') AS anon,
           list_contains(json_keys(rec), 'userhidden') AS userhidden, list_contains(json_keys(rec), 'commenthidden') AS commenthidden,
           (rec->>'oldlen')::BIGINT AS oldlen, (rec->>'newlen')::BIGINT AS newlen, rec->>'timestamp' AS timestamp,
           rec->>'comment' AS comment, CAST(rec->'tags' AS VARCHAR) AS tags, rec->>'logtype' AS logtype, rec->>'logaction' AS logaction
    FROM recs
), loaded AS (
    SELECT coalesce(wiki, '') AS wiki, rcid, coalesce(type, '') AS type, ns, coalesce(title, '') AS title, pageid, revid, old_revid,
           coalesce("user", '') AS "user", userid, bot, minor, new, anon, userhidden, commenthidden, oldlen, newlen,
           coalesce(timestamp, '') AS timestamp, coalesce(comment, '') AS comment, coalesce(tags, '') AS tags,
           coalesce(logtype, '') AS logtype, coalesce(logaction, '') AS logaction
    FROM flat
)
, counted AS (
    SELECT wiki, s AS time_slot_start, s + INTERVAL 30 MINUTE AS time_slot_end, count(*)::BIGINT AS num_changes
    FROM (SELECT wiki, date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS s FROM loaded) GROUP BY wiki, s
)
SELECT * FROM counted QUALIFY rank() OVER (PARTITION BY wiki ORDER BY num_changes DESC) <= 3
