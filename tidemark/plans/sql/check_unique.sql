-- Non-null change ids occurring more than once.
SELECT rcid, count(*)::BIGINT AS n FROM changes WHERE rcid IS NOT NULL GROUP BY rcid HAVING count(*) > 1
