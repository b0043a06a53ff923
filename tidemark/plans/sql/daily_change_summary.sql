-- Per day over the first-arrived version of each change.
WITH firsts AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start, page_no, pos) = 1
)
SELECT CAST(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day, count(*)::BIGINT AS num_changes, count(DISTINCT pageid)::BIGINT AS distinct_pages,
       count(DISTINCT "user")::BIGINT AS distinct_users, CAST(count(*) FILTER (WHERE bot) AS DOUBLE) / count(*) AS bot_share
FROM firsts GROUP BY 1
