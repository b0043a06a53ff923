-- Arrival columns dropped, tags as JSON text, equal rows kept once, null text filled.
SELECT rcid, type, ns, title, pageid, revid, old_revid, coalesce("user", '') AS "user", userid, bot, minor, oldlen, newlen, coalesce(timestamp, '') AS timestamp, coalesce(comment, '') AS comment, coalesce(tags, '') AS tags, coalesce(logtype, '') AS logtype, coalesce(logaction, '') AS logaction FROM (SELECT DISTINCT rcid, type, ns, title, pageid, revid, old_revid, "user", userid, bot, minor, oldlen, newlen, timestamp, comment, CAST(to_json(tags) AS VARCHAR) AS tags, logtype, logaction FROM changes)
