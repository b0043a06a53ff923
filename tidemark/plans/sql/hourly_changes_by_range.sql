-- Rows per scan range, with late and early arrivals.
SELECT range_start, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE date_trunc('hour', strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) < range_start)::BIGINT AS late,
       count(*) FILTER (WHERE strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') > range_start + INTERVAL 1 HOUR)::BIGINT AS early
FROM changes GROUP BY range_start
