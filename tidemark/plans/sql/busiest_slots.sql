-- Slots of rank 1 to 3 by number of changes, ties included.
WITH slots AS (
    SELECT date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS time_slot_start FROM changes
), counted AS (
    SELECT time_slot_start, time_slot_start + INTERVAL 30 MINUTE AS time_slot_end, count(*)::BIGINT AS num_changes
    FROM slots GROUP BY time_slot_start
)
SELECT time_slot_start, time_slot_end, num_changes FROM counted
QUALIFY rank() OVER (ORDER BY num_changes DESC) <= 3
