-- Orphans under the single-column foreign keys; NULL passes.
SELECT 'products' AS table_name, 'fk:products.varietal' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE varietal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM varietals p WHERE p.name = products.varietal) GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'fk:products.origin' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE origin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM origins p WHERE p.name = products.origin) GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'fk:references.product' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product = refs.product) GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'fk:supply_lines.barcode' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM refs p WHERE p.barcode = supply_lines.barcode) GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'fk:supply_lines.taxid' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE taxid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.taxid = supply_lines.taxid) GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'fk:posts.username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clients p WHERE p.username = posts_m.username) GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'fk:lines_anonym.barcode' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM refs p WHERE p.barcode = lines_anonym.barcode) GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'fk:client_lines.barcode' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM refs p WHERE p.barcode = client_lines.barcode) GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'fk:client_addresses.username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clients p WHERE p.username = client_addresses.username) GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'fk:client_cards.username' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clients p WHERE p.username = client_cards.username) GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'fk:client_lines.cardnum' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE cardnum IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_cards p WHERE p.cardnum = client_lines.cardnum) GROUP BY 3
