-- Row counts of the 16 loaded tables.
SELECT 'varietals' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM varietals
UNION ALL SELECT 'origins', COUNT(*) FROM origins
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'references', COUNT(*) FROM refs
UNION ALL SELECT 'providers', COUNT(*) FROM providers
UNION ALL SELECT 'supply_lines', COUNT(*) FROM supply_lines
UNION ALL SELECT 'replacements', COUNT(*) FROM repl
UNION ALL SELECT 'clients', COUNT(*) FROM clients
UNION ALL SELECT 'posts', COUNT(*) FROM posts_m
UNION ALL SELECT 'anonyposts', COUNT(*) FROM anonyposts
UNION ALL SELECT 'orders_anonym', COUNT(*) FROM orders_anonym
UNION ALL SELECT 'lines_anonym', COUNT(*) FROM lines_anonym
UNION ALL SELECT 'client_addresses', COUNT(*) FROM client_addresses
UNION ALL SELECT 'client_cards', COUNT(*) FROM client_cards
UNION ALL SELECT 'orders_clients', COUNT(*) FROM orders_clients
UNION ALL SELECT 'client_lines', COUNT(*) FROM client_lines
