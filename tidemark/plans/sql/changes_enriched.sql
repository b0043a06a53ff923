-- First-arrived version of each change with its page's current metadata.
WITH firsts AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start, page_no, pos) = 1
), cur AS (SELECT * FROM (SELECT * FROM page_records QUALIFY row_number() OVER (PARTITION BY pageid ORDER BY fetched_at DESC NULLS LAST, (missing IS NOT NULL), lastrevid DESC NULLS LAST, title ASC NULLS FIRST, fullurl ASC NULLS FIRST, length ASC NULLS FIRST, touched ASC NULLS FIRST, ns ASC NULLS FIRST, contentmodel ASC NULLS FIRST, pagelanguage ASC NULLS FIRST, revisions ASC NULLS FIRST) = 1) WHERE missing IS NULL)
SELECT f.rcid, f.pageid, strptime(f.timestamp, '%Y-%m-%dT%H:%M:%SZ') AS change_time, f.title,
       cur.title AS page_title, cur.length AS page_length, cur.lastrevid AS page_lastrevid
FROM firsts f LEFT JOIN cur ON f.pageid = cur.pageid
