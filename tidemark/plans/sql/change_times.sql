-- Parsed change time and its ISO text per row.
SELECT rcid, range_start, page_no, pos, strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS change_time, strftime(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') AS iso_text
FROM changes
