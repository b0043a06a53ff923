-- Busiest slots over the loaded change table.
WITH loaded AS (SELECT rcid, type, ns, title, pageid, revid, old_revid, coalesce("user", '') AS "user", userid, bot, minor, oldlen, newlen, coalesce(timestamp, '') AS timestamp, coalesce(comment, '') AS comment, coalesce(tags, '') AS tags, coalesce(logtype, '') AS logtype, coalesce(logaction, '') AS logaction FROM (SELECT DISTINCT rcid, type, ns, title, pageid, revid, old_revid, "user", userid, bot, minor, oldlen, newlen, timestamp, comment, CAST(to_json(tags) AS VARCHAR) AS tags, logtype, logaction FROM changes)),
counted AS (
    SELECT s AS time_slot_start, s + INTERVAL 30 MINUTE AS time_slot_end, count(*)::BIGINT AS num_changes
    FROM (SELECT date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS s FROM loaded) GROUP BY s
)
SELECT * FROM counted QUALIFY rank() OVER (ORDER BY num_changes DESC) <= 3
