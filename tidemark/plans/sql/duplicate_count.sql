-- Surplus rows, comparing whole records and change ids.
SELECT 'record' AS subset,
       CAST((SELECT count(*) FROM changes) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (range_start, page_no, pos) FROM changes)) AS BIGINT) AS duplicates
UNION ALL
SELECT 'rcid', CAST((SELECT count(*) FROM changes) - (SELECT count(*) FROM (SELECT DISTINCT rcid FROM changes)) AS BIGINT)
