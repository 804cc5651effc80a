-- The loaded supply_lines table.
SELECT * FROM supply_lines
