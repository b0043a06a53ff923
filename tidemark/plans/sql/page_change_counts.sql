-- Distinct changes and rows per page, with the current title.
WITH cur AS (SELECT pageid, title FROM (SELECT * FROM page_records QUALIFY row_number() OVER (PARTITION BY pageid ORDER BY fetched_at DESC NULLS LAST, (missing IS NOT NULL), lastrevid DESC NULLS LAST, title ASC NULLS FIRST, fullurl ASC NULLS FIRST, length ASC NULLS FIRST, touched ASC NULLS FIRST, ns ASC NULLS FIRST, contentmodel ASC NULLS FIRST, pagelanguage ASC NULLS FIRST, revisions ASC NULLS FIRST) = 1) WHERE missing IS NULL)
SELECT c.pageid, count(DISTINCT c.rcid)::BIGINT AS num_changes, count(*)::BIGINT AS num_rows, any_value(cur.title) AS page_title
FROM changes c LEFT JOIN cur ON c.pageid = cur.pageid
WHERE c.pageid IS NOT NULL GROUP BY c.pageid
