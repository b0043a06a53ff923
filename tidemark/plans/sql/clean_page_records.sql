-- Revisions as JSON text, equal rows kept once, then null text filled.
SELECT pageid, ns, coalesce(title, '') AS title, coalesce(missing, '') AS missing, coalesce(contentmodel, '') AS contentmodel,
       coalesce(pagelanguage, '') AS pagelanguage, coalesce(touched, '') AS touched, lastrevid, length,
       coalesce(fullurl, '') AS fullurl, coalesce(revisions, '') AS revisions, fetched_at
FROM (SELECT DISTINCT pageid, ns, title, missing, contentmodel, pagelanguage, touched, lastrevid, length, fullurl,
             CAST(to_json(revisions) AS VARCHAR) AS revisions, fetched_at FROM page_records)
