-- The loaded clients table.
SELECT * FROM clients
