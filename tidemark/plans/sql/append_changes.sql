-- Every landed row, as often as it occurs.
SELECT * FROM changes
