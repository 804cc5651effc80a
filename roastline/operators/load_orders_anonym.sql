-- The loaded orders_anonym table.
SELECT * FROM orders_anonym
