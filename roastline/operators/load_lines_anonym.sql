-- The loaded lines_anonym table.
SELECT * FROM lines_anonym
