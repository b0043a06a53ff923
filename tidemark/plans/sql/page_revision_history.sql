-- One row per revision element of every page record.
SELECT pageid, fetched_at, r.revid, r.parentid, r."user", strptime(r.timestamp, '%Y-%m-%dT%H:%M:%SZ') AS rev_time
FROM (SELECT pageid, fetched_at, unnest(revisions) AS r FROM page_records)
