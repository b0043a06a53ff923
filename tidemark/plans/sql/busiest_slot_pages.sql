-- Rows per page in each 15-minute slot of rank 1 to 3, with the page's share and current title.
WITH slotted AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS time_slot_start, pageid FROM changes
), peaks AS (
    SELECT time_slot_start, count(*) AS total FROM slotted GROUP BY time_slot_start QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 3
), cur AS (
    SELECT pageid, title, missing FROM page_records
    QUALIFY row_number() OVER (PARTITION BY pageid ORDER BY fetched_at DESC, (missing IS NOT NULL), lastrevid DESC NULLS LAST, title ASC NULLS FIRST) = 1
)
SELECT s.time_slot_start, s.pageid, count(*) AS num_changes, count(*) / any_value(p.total) AS share, any_value(c.title) AS page_title
FROM slotted s JOIN peaks p USING (time_slot_start) LEFT JOIN cur c ON s.pageid = c.pageid AND c.missing IS NULL
GROUP BY s.time_slot_start, s.pageid
