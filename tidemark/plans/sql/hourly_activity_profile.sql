-- Changes per hour of the day and change type, first-arrived versions only.
WITH firsts AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY rcid ORDER BY range_start, page_no, pos) = 1
), per_hour AS (
    SELECT CAST(hour(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS INTEGER) AS hour, type, count(*)::BIGINT AS num_changes FROM firsts GROUP BY ALL
)
SELECT hour, type, num_changes, num_changes / sum(num_changes) OVER (PARTITION BY type) AS share FROM per_hour
