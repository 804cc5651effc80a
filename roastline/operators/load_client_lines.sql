-- The loaded client_lines table.
SELECT * FROM client_lines
