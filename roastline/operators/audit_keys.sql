-- Primary-key duplicates of every model table and (product, barcode) duplicates of items.
SELECT 'varietals' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(name AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM varietals GROUP BY name HAVING COUNT(*) > 1
UNION ALL
SELECT 'origins' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(name AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM origins GROUP BY name HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products GROUP BY product HAVING COUNT(*) > 1
UNION ALL
SELECT 'references' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs GROUP BY barcode HAVING COUNT(*) > 1
UNION ALL
SELECT 'providers' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers GROUP BY taxid HAVING COUNT(*) > 1
UNION ALL
SELECT 'supply_lines' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines GROUP BY taxid, barcode HAVING COUNT(*) > 1
UNION ALL
SELECT 'replacements' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl GROUP BY taxid, barcode, orderdate HAVING COUNT(*) > 1
UNION ALL
SELECT 'clients' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients GROUP BY username HAVING COUNT(*) > 1
UNION ALL
SELECT 'posts' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m GROUP BY username, postdate HAVING COUNT(*) > 1
UNION ALL
SELECT 'anonyposts' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts GROUP BY postdate HAVING COUNT(*) > 1
UNION ALL
SELECT 'orders_anonym' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym GROUP BY orderdate, contact, dliv_town, dliv_country HAVING COUNT(*) > 1
UNION ALL
SELECT 'lines_anonym' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym GROUP BY orderdate, contact, dliv_town, dliv_country, barcode HAVING COUNT(*) > 1
UNION ALL
SELECT 'client_addresses' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses GROUP BY username, town, country HAVING COUNT(*) > 1
UNION ALL
SELECT 'client_cards' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards GROUP BY cardnum HAVING COUNT(*) > 1
UNION ALL
SELECT 'orders_clients' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients GROUP BY orderdate, username, town, country HAVING COUNT(*) > 1
UNION ALL
SELECT 'client_lines' AS table_name, 'pk' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines GROUP BY orderdate, username, town, country, barcode HAVING COUNT(*) > 1
UNION ALL
SELECT 'references', 'unique', row_key, CAST(SUM(n) AS BIGINT) FROM (SELECT concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, COUNT(*) AS n FROM refs GROUP BY product, barcode HAVING COUNT(*) > 1) GROUP BY row_key
