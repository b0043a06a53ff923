WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY rcid ORDER BY range_start DESC, page_no DESC, pos DESC) AS nth
    FROM changes
),
reverts AS (
    SELECT pageid, "user", strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS t
    FROM arrivals
    WHERE nth = 1
      AND list_has_any(tags, ['mw-undo', 'mw-rollback', 'mw-manual-revert'])
      AND "user" IS NOT NULL
      AND pageid <> 0
),
counted AS (
    SELECT a.pageid, a."user", a.t, (
        SELECT count(*) FROM reverts b
        WHERE b.pageid = a.pageid AND b."user" = a."user" AND b.t <= a.t AND b.t > a.t - INTERVAL 24 HOURS
    ) AS recent
    FROM reverts a
)
SELECT pageid, "user", count(*) AS reverts, max(recent) AS most_in_24h, min(t) FILTER (recent > 3) AS first_breach
FROM counted
GROUP BY pageid, "user"
HAVING max(recent) > 3
