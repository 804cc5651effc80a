-- The loaded providers table.
SELECT * FROM providers
