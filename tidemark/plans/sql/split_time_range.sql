-- Hourly ranges per change type, anchored at the type's first change time.
WITH spans AS (SELECT type, min(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS lo, max(strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS hi FROM changes GROUP BY type)
SELECT type, s AS range_start, least(s + INTERVAL 1 HOUR, hi) AS range_end
FROM (SELECT type, hi, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS s FROM spans WHERE lo < hi)
WHERE s < hi
