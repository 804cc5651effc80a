-- Orders, lines, units, spend and first/last order per registered client.
SELECT u.username,
       CAST((SELECT COUNT(*) FROM orders_clients o WHERE o.username = u.username) AS BIGINT) AS n_orders,
       CAST((SELECT COUNT(*) FROM client_lines l WHERE l.username = u.username) AS BIGINT) AS n_lines,
       CAST(COALESCE((SELECT SUM(quantity) FROM client_lines l WHERE l.username = u.username), 0) AS BIGINT) AS units,
       CAST(COALESCE((SELECT SUM(price * quantity) FROM client_lines l WHERE l.username = u.username), 0) AS DECIMAL(38,2)) AS spend,
       (SELECT MIN(orderdate) FROM orders_clients o WHERE o.username = u.username) AS first_order,
       (SELECT MAX(orderdate) FROM orders_clients o WHERE o.username = u.username) AS last_order
FROM (SELECT DISTINCT username FROM clients WHERE username IS NOT NULL) u
