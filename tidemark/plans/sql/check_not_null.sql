-- Rows whose page id is null.
SELECT rcid, range_start, page_no, pos FROM changes WHERE pageid IS NULL
