-- Per editor name: distinct changes, any bot flag, first and last change.
SELECT "user", count(DISTINCT rcid)::BIGINT AS num_changes, coalesce(bool_or(bot), false) AS any_bot,
       min(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS first_change, max(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS last_change
FROM changes WHERE "user" IS NOT NULL GROUP BY "user"
