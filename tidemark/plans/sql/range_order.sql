-- Rows numbered oldest first within each scan range.
SELECT range_start,
       CAST(row_number() OVER (PARTITION BY range_start ORDER BY strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ'), rcid, page_no, pos) AS INTEGER) AS seq,
       rcid, timestamp
FROM changes
