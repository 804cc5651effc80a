-- The loaded references (items) table.
SELECT * FROM refs
