-- Rows equal in every column kept once.
SELECT DISTINCT * FROM changes
