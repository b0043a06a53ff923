-- Rows per (slot, change type).
SELECT date_trunc('minute', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) - to_minutes(CAST(minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) % 15 AS BIGINT)) AS time_slot_start, type, count(*)::BIGINT AS num_changes
FROM changes GROUP BY ALL
