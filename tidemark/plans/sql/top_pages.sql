-- Pages of rank 1 to 10 by distinct changes.
SELECT pageid, count(DISTINCT rcid)::BIGINT AS num_changes,
       CAST(rank() OVER (ORDER BY count(DISTINCT rcid) DESC) AS INTEGER) AS rank
FROM changes WHERE pageid IS NOT NULL GROUP BY pageid
QUALIFY rank() OVER (ORDER BY count(DISTINCT rcid) DESC) <= 10
