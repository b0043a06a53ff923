-- The busiest-slots answer per calendar day, with rank.
WITH counted AS (
    SELECT s, count(*)::BIGINT AS n FROM (SELECT date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS s FROM changes) GROUP BY s
)
SELECT CAST(s AS DATE) AS day, s AS time_slot_start, s + INTERVAL 30 MINUTE AS time_slot_end, n AS num_changes,
       CAST(rank() OVER (PARTITION BY CAST(s AS DATE) ORDER BY n DESC) AS INTEGER) AS rank
FROM counted
QUALIFY rank() OVER (PARTITION BY CAST(s AS DATE) ORDER BY n DESC) <= 3
