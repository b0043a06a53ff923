-- First-arrived changes of each editor, split where the next one comes more than 30 minutes later.
WITH firsts AS (
    SELECT rcid, "user", pageid, strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS t FROM changes
    QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start, page_no, pos) = 1
), gaps AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY "user" ORDER BY t, rcid) > INTERVAL 30 MINUTE, true) AS opens
    FROM firsts WHERE "user" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY "user" ORDER BY t, rcid) AS session FROM gaps
)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS num_changes, count(DISTINCT pageid) AS distinct_pages
FROM numbered GROUP BY "user", session
