-- The loaded orders_clients table.
SELECT * FROM orders_clients
