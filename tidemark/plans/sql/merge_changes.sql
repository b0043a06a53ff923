-- Last-arrived row of each change id.
SELECT rcid, type, title, pageid, "user", timestamp, comment, tags, range_start, page_no, pos FROM changes
QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start DESC, page_no DESC, pos DESC) = 1
