-- Changed pages without a stored record, or with one older than their changes.
WITH latest AS (
    SELECT * FROM page_records QUALIFY row_number() OVER (PARTITION BY pageid ORDER BY fetched_at DESC NULLS LAST, (missing IS NOT NULL), lastrevid DESC NULLS LAST) = 1
), changed AS (
    SELECT pageid, revid, strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS t FROM changes WHERE pageid > 0
)
SELECT c.pageid, CASE WHEN any_value(l.fetched_at) IS NULL THEN 'new' ELSE 'stale' END AS reason,
       max(c.revid) AS latest_revid, any_value(l.lastrevid) AS stored_revid
FROM changed c LEFT JOIN latest l ON c.pageid = l.pageid GROUP BY c.pageid
HAVING any_value(l.fetched_at) IS NULL OR bool_or(c.t > l.fetched_at)
    OR (any_value(l.missing) IS NULL AND coalesce(any_value(l.lastrevid), 0) < max(c.revid))
