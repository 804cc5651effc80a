-- The loaded origins table.
SELECT * FROM origins
