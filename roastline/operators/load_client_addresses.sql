-- The loaded client_addresses table.
SELECT * FROM client_addresses
