-- Rows that arrived with a range starting after the change.
SELECT rcid, range_start, page_no, pos, strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS change_time,
       CAST(epoch(range_start) - epoch(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS BIGINT) AS lag_seconds
FROM changes WHERE range_start > strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')
