-- Current metadata of existing pages that the feed touched.
SELECT pageid, title, lastrevid, length, fullurl, fetched_at FROM (SELECT * FROM page_records QUALIFY row_number() OVER (PARTITION BY pageid ORDER BY fetched_at DESC NULLS LAST, (missing IS NOT NULL), lastrevid DESC NULLS LAST, title ASC NULLS FIRST, fullurl ASC NULLS FIRST, length ASC NULLS FIRST, touched ASC NULLS FIRST, ns ASC NULLS FIRST, contentmodel ASC NULLS FIRST, pagelanguage ASC NULLS FIRST, revisions ASC NULLS FIRST) = 1)
WHERE missing IS NULL AND pageid IN (SELECT pageid FROM changes WHERE pageid IS NOT NULL)
