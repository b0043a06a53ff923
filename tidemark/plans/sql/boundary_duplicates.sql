-- Changes returned by more than one scan range.
WITH firsts AS (
    SELECT rcid, timestamp FROM changes
    QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start, page_no, pos) = 1
), multi AS (
    SELECT rcid, count(DISTINCT range_start)::BIGINT AS ranges FROM changes GROUP BY rcid HAVING count(DISTINCT range_start) > 1
)
SELECT m.rcid, m.ranges, (minute(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) = 0 AND second(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) = 0) AS on_boundary, strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS change_time
FROM multi m JOIN firsts f ON m.rcid = f.rcid
