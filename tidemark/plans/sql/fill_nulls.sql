-- Null text filled with "", typed nulls kept.
SELECT rcid, range_start, page_no, pos, coalesce("user", '') AS "user", coalesce(comment, '') AS comment,
       coalesce(logtype, '') AS logtype, coalesce(logaction, '') AS logaction, pageid, userid
FROM changes
