-- Every non-empty slot with its rank by count.
SELECT s AS time_slot_start, s + INTERVAL 30 MINUTE AS time_slot_end, count(*)::BIGINT AS num_changes,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM (SELECT date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS s FROM changes) GROUP BY s
