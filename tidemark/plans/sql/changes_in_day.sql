-- Rows whose change time lies within the run's day, both ends inclusive.
SELECT rcid, timestamp, range_start, page_no, pos FROM changes
WHERE strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') BETWEEN TIMESTAMP '2025-03-09 00:00:00' AND TIMESTAMP '2025-03-09 23:59:59'
