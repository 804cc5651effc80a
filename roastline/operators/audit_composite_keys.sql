-- Orphans under the composite foreign keys; any NULL part passes.
SELECT 'replacements' AS table_name, 'fk:replacements.taxid,barcode' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE taxid IS NOT NULL AND barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM supply_lines p WHERE p.taxid = repl.taxid AND p.barcode = repl.barcode) GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'fk:posts.product,barcode' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE product IS NOT NULL AND barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM refs p WHERE p.product = posts_m.product AND p.barcode = posts_m.barcode) GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'fk:anonyposts.product,barcode' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE product IS NOT NULL AND barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM refs p WHERE p.product = anonyposts.product AND p.barcode = anonyposts.barcode) GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'fk:lines_anonym.orderdate,contact,dliv_town,dliv_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE orderdate IS NOT NULL AND contact IS NOT NULL AND dliv_town IS NOT NULL AND dliv_country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_anonym p WHERE p.orderdate = lines_anonym.orderdate AND p.contact = lines_anonym.contact AND p.dliv_town = lines_anonym.dliv_town AND p.dliv_country = lines_anonym.dliv_country) GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'fk:orders_clients.username,town,country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE username IS NOT NULL AND town IS NOT NULL AND country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_addresses p WHERE p.username = orders_clients.username AND p.town = orders_clients.town AND p.country = orders_clients.country) GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'fk:orders_clients.username,bill_town,bill_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE username IS NOT NULL AND bill_town IS NOT NULL AND bill_country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_addresses p WHERE p.username = orders_clients.username AND p.town = orders_clients.bill_town AND p.country = orders_clients.bill_country) GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'fk:client_lines.orderdate,username,town,country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE orderdate IS NOT NULL AND username IS NOT NULL AND town IS NOT NULL AND country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_clients p WHERE p.orderdate = client_lines.orderdate AND p.username = client_lines.username AND p.town = client_lines.town AND p.country = client_lines.country) GROUP BY 3
