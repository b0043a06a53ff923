-- Runs of equal states per page over its fetches, each lasting until the next run starts.
WITH one AS (
    SELECT pageid, fetched_at, missing IS NOT NULL AS is_missing, ns, title, contentmodel, lastrevid, length FROM page_records
    QUALIFY row_number() OVER (PARTITION BY pageid, fetched_at ORDER BY (missing IS NOT NULL), lastrevid DESC NULLS LAST, title ASC NULLS FIRST, fullurl ASC NULLS FIRST, length ASC NULLS FIRST, touched ASC NULLS FIRST, ns ASC NULLS FIRST, contentmodel ASC NULLS FIRST, pagelanguage ASC NULLS FIRST, revisions ASC NULLS FIRST) = 1
), stated AS (
    SELECT *, to_json([is_missing::VARCHAR, ns::VARCHAR, title, contentmodel, lastrevid::VARCHAR, length::VARCHAR]) AS state FROM one
), runs AS (
    SELECT * FROM stated QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY pageid ORDER BY fetched_at)
)
SELECT pageid, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY pageid ORDER BY fetched_at) AS valid_to,
       is_missing, ns, title, contentmodel, lastrevid, length FROM runs
