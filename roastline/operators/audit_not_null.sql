-- NULLs in primary-key and required columns.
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
