-- Bytes added and removed per page over the first-arrived version of each change.
WITH firsts AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start, page_no, pos) = 1
)
SELECT pageid, count(*)::BIGINT AS num_changes,
       sum(greatest(newlen - oldlen, 0))::BIGINT AS bytes_added,
       sum(greatest(oldlen - newlen, 0))::BIGINT AS bytes_removed,
       sum(newlen - oldlen)::BIGINT AS net_bytes
FROM firsts WHERE pageid IS NOT NULL AND oldlen IS NOT NULL AND newlen IS NOT NULL
GROUP BY pageid
