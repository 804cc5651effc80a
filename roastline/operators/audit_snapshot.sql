-- Every audit together; each violation once.
SELECT DISTINCT * FROM (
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
UNION ALL
SELECT 'varietals' AS table_name, 'not_null:name' AS rule, concat_ws('|', COALESCE(CAST(name AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM varietals WHERE name IS NULL GROUP BY 3
UNION ALL
SELECT 'origins' AS table_name, 'not_null:name' AS rule, concat_ws('|', COALESCE(CAST(name AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM origins WHERE name IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:product' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE product IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:coffea' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE coffea IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:varietal' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE varietal IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:origin' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE origin IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:roast' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE roast IS NULL GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'not_null:decaf' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE decaf IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:barcode' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE barcode IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:product' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE product IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:format' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE format IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:pack_type' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE pack_type IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:pack_unit' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE pack_unit IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:quantity' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE quantity IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:price' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE price IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:cur_stock' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE cur_stock IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:min_stock' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE min_stock IS NULL GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'not_null:max_stock' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE max_stock IS NULL GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'not_null:taxid' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE taxid IS NULL GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'not_null:name' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE name IS NULL GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'not_null:person' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE person IS NULL GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'not_null:email' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE email IS NULL GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'not_null:mobile' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE mobile IS NULL GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'not_null:address' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE address IS NULL GROUP BY 3
UNION ALL
SELECT 'providers' AS table_name, 'not_null:country' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM providers WHERE country IS NULL GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'not_null:taxid' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE taxid IS NULL GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'not_null:barcode' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE barcode IS NULL GROUP BY 3
UNION ALL
SELECT 'supply_lines' AS table_name, 'not_null:cost' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM supply_lines WHERE cost IS NULL GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'not_null:taxid' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE taxid IS NULL GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'not_null:barcode' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE barcode IS NULL GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'not_null:orderdate' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE orderdate IS NULL GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'not_null:status' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE status IS NULL GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'not_null:units' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE units IS NULL GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'not_null:payment' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE payment IS NULL GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'not_null:username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE username IS NULL GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'not_null:reg_datetime' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE reg_datetime IS NULL GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'not_null:user_passw' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE user_passw IS NULL GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'not_null:name' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE name IS NULL GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'not_null:surn1' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE surn1 IS NULL GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'not_null:preference' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE preference IS NULL GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'not_null:voucher' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE voucher IS NULL GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'not_null:username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE username IS NULL GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'not_null:postdate' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE postdate IS NULL GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'not_null:product' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE product IS NULL GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'not_null:score' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE score IS NULL GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'not_null:text' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE text IS NULL GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'not_null:likes' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE likes IS NULL GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'not_null:postdate' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE postdate IS NULL GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'not_null:product' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE product IS NULL GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'not_null:score' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE score IS NULL GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'not_null:text' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE text IS NULL GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'not_null:likes' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE likes IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:orderdate' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE orderdate IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:contact' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE contact IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:dliv_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE dliv_town IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:dliv_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE dliv_country IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:name' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE name IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:surn1' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE surn1 IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:bill_waytype' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE bill_waytype IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:bill_wayname' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE bill_wayname IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:bill_zip' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE bill_zip IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:bill_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE bill_town IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:bill_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE bill_country IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:dliv_waytype' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE dliv_waytype IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:dliv_wayname' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE dliv_wayname IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_anonym' AS table_name, 'not_null:dliv_zip' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_anonym WHERE dliv_zip IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:orderdate' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE orderdate IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:contact' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE contact IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:dliv_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE dliv_town IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:dliv_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE dliv_country IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:barcode' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE barcode IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:price' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE price IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:quantity' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE quantity IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'not_null:pay_type' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE pay_type IS NULL GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'not_null:username' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE username IS NULL GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'not_null:town' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE town IS NULL GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'not_null:country' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE country IS NULL GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'not_null:waytype' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE waytype IS NULL GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'not_null:wayname' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE wayname IS NULL GROUP BY 3
UNION ALL
SELECT 'client_addresses' AS table_name, 'not_null:zip' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_addresses WHERE zip IS NULL GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'not_null:cardnum' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE cardnum IS NULL GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'not_null:username' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE username IS NULL GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'not_null:card_comp' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE card_comp IS NULL GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'not_null:card_holder' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE card_holder IS NULL GROUP BY 3
UNION ALL
SELECT 'client_cards' AS table_name, 'not_null:card_expir' AS rule, concat_ws('|', COALESCE(CAST(cardnum AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_cards WHERE card_expir IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'not_null:orderdate' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE orderdate IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'not_null:username' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE username IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'not_null:town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE town IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'not_null:country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE country IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'not_null:bill_town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE bill_town IS NULL GROUP BY 3
UNION ALL
SELECT 'orders_clients' AS table_name, 'not_null:bill_country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM orders_clients WHERE bill_country IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:orderdate' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE orderdate IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:username' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE username IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:town' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE town IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:country' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE country IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:barcode' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE barcode IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:price' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE price IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:quantity' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE quantity IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'not_null:pay_type' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE pay_type IS NULL GROUP BY 3
UNION ALL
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
UNION ALL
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
UNION ALL
SELECT 'products' AS table_name, 'domain:coffea' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE coffea IS NOT NULL AND coffea NOT IN ('A', 'C', 'L') GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'domain:roast' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE roast IS NOT NULL AND roast NOT IN ('N', 'H', 'B') GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'domain:decaf' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE decaf IS NOT NULL AND decaf NOT IN ('Y', 'N') GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'domain:format' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE format IS NOT NULL AND format NOT IN ('C', 'G', 'P', 'R', 'B', 'F') GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'domain:status' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE status IS NOT NULL AND status NOT IN ('D', 'P', 'F') GROUP BY 3
UNION ALL
SELECT 'posts' AS table_name, 'score_range' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE score < 0 OR score > 5 GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'score_range' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE score < 0 OR score > 5 GROUP BY 3
UNION ALL
SELECT 'clients' AS table_name, 'contact' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE email IS NULL AND mobile IS NULL GROUP BY 3
UNION ALL
SELECT 'client_lines' AS table_name, 'card_payment' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE upper(pay_type) = 'CREDIT CARD' AND cardnum IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'card_payment' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE upper(pay_type) = 'CREDIT CARD' AND (card_comp IS NULL OR card_num IS NULL OR card_holder IS NULL OR card_expir IS NULL) GROUP BY 3
UNION ALL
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
)
