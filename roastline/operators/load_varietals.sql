-- The loaded varietals table.
SELECT * FROM varietals
