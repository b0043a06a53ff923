-- Distinct changes carrying each tag.
SELECT tag, count(DISTINCT rcid)::BIGINT AS num_changes
FROM (SELECT rcid, unnest(tags) AS tag FROM changes) WHERE tag IS NOT NULL GROUP BY tag
