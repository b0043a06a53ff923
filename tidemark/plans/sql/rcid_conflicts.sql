-- Change ids whose records disagree between fetches.
SELECT rcid, count(*)::BIGINT AS versions
FROM (SELECT DISTINCT * EXCLUDE (range_start, page_no, pos) FROM changes) GROUP BY rcid HAVING count(*) > 1
