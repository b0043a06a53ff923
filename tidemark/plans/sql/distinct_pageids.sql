-- Distinct non-null page ids of the feed.
SELECT DISTINCT pageid FROM changes WHERE pageid IS NOT NULL
