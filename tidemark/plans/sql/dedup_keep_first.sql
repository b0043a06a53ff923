-- First-arrived row of each change id.
SELECT * FROM changes
QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start, page_no, pos) = 1
