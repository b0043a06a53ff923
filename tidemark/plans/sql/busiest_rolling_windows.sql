-- True 30-minute windows sliding by 15 minutes, ranks 1 to 3.
WITH starts AS (
    SELECT date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS s FROM changes
), windows AS (
    SELECT s AS w FROM starts UNION ALL SELECT s - INTERVAL 15 MINUTE FROM starts
)
SELECT w AS window_start, w + INTERVAL 30 MINUTE AS window_end, count(*)::BIGINT AS num_changes
FROM windows GROUP BY w
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 3
