-- Every slot tied for the most changes.
SELECT s AS time_slot_start, s + INTERVAL 30 MINUTE AS time_slot_end, count(*)::BIGINT AS num_changes
FROM (SELECT date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS s FROM changes) GROUP BY s
QUALIFY count(*) = max(count(*)) OVER ()
