-- Values longer or larger than the declared widths.
SELECT 'varietals' AS table_name, 'width:name' AS rule, concat_ws('|', COALESCE(CAST(name AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM varietals WHERE length(name) > 30 GROUP BY 3
UNION ALL
SELECT 'origins' AS table_name, 'width:name' AS rule, concat_ws('|', COALESCE(CAST(name AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM origins WHERE length(name) > 30 GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'width:product' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE length(product) > 50 GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'width:varietal' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE length(varietal) > 30 GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'width:origin' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE length(origin) > 15 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:barcode' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE length(barcode) > 15 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:product' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE length(product) > 50 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:pack_type' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE length(pack_type) > 10 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:pack_unit' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE length(pack_unit) > 10 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:quantity' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE abs(CAST(quantity AS BIGINT)) >= 1000000 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:price' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(12,2)) IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:cur_stock' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE abs(CAST(cur_stock AS BIGINT)) >= 100000 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:min_stock' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE abs(CAST(min_stock AS BIGINT)) >= 100000 GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'width:max_stock' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE abs(CAST(max_stock AS BIGINT)) >= 100000 GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'width:taxid' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE length(taxid) > 10 GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'width:name' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE length(name) > 35 GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'width:email' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE length(email) > 60 GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'width:mobile' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE abs(CAST(mobile AS BIGINT)) >= 1000000000 GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'width:country' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE length(country) > 45 GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'width:taxid' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE length(taxid) > 10 GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'width:barcode' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE length(barcode) > 15 GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'width:cost' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE cost IS NOT NULL AND TRY_CAST(cost AS DECIMAL(10,2)) IS NULL GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'width:taxid' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE length(taxid) > 10 GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'width:barcode' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE length(barcode) > 15 GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'width:units' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE abs(CAST(units AS BIGINT)) >= 100000 GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'width:username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE length(username) > 30 GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'width:name' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE length(name) > 35 GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'width:email' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE length(email) > 60 GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'width:mobile' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE abs(CAST(mobile AS BIGINT)) >= 1000000000 GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'width:username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE length(username) > 30 GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'width:barcode' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE length(barcode) > 15 GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'width:product' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE length(product) > 50 GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'width:score' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE abs(CAST(score AS BIGINT)) >= 10 GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'width:title' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE length(title) > 50 GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'width:text' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE length(text) > 2000 GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'width:barcode' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE length(barcode) > 15 GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'width:product' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE length(product) > 50 GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'width:score' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE abs(CAST(score AS BIGINT)) >= 10 GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'width:title' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE length(title) > 50 GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'width:text' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE length(text) > 2000 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:contact' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(contact) > 60 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:name' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(name) > 35 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:bill_door' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(bill_door) > 1 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:bill_zip' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(bill_zip) > 5 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:bill_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(bill_town) > 45 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:bill_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(bill_country) > 45 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:dliv_door' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(dliv_door) > 2 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:dliv_zip' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(dliv_zip) > 5 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:dliv_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(dliv_town) > 45 GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'width:dliv_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE length(dliv_country) > 45 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:contact' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE length(contact) > 60 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:dliv_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE length(dliv_town) > 45 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:dliv_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE length(dliv_country) > 45 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:barcode' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE length(barcode) > 15 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:price' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(12,2)) IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:quantity' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE abs(CAST(quantity AS BIGINT)) >= 100 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:pay_type' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE length(pay_type) > 15 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:card_comp' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE length(card_comp) > 15 GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:card_num' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE card_num IS NOT NULL AND TRY_CAST(card_num AS DECIMAL(20,0)) IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'width:card_holder' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE length(card_holder) > 30 GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'width:username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE length(username) > 30 GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'width:door' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE length(door) > 2 GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'width:zip' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE length(zip) > 5 GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'width:town' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE length(town) > 45 GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'width:country' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE length(country) > 45 GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'width:cardnum' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE cardnum IS NOT NULL AND TRY_CAST(cardnum AS DECIMAL(20,0)) IS NULL GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'width:username' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE length(username) > 30 GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'width:card_comp' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE length(card_comp) > 15 GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'width:card_holder' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE length(card_holder) > 30 GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'width:username' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE length(username) > 30 GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'width:town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE length(town) > 45 GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'width:country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE length(country) > 45 GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'width:bill_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE length(bill_town) > 45 GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'width:bill_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE length(bill_country) > 45 GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:username' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE length(username) > 30 GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE length(town) > 45 GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE length(country) > 45 GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:barcode' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE length(barcode) > 15 GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:price' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(12,2)) IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:quantity' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE abs(CAST(quantity AS BIGINT)) >= 100 GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:pay_type' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE length(pay_type) > 15 GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'width:cardnum' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE cardnum IS NOT NULL AND TRY_CAST(cardnum AS DECIMAL(20,0)) IS NULL GROUP BY 3
