-- Columns, types, row, NULL and distinct counts of every model table.
SELECT table_name, column_name, data_type, CAST(position AS INTEGER) AS position, n_rows, n_null, COALESCE(n_distinct, 0) AS n_distinct FROM (
SELECT 'varietals' AS table_name, 'name' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(name) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM varietals
UNION ALL
SELECT 'origins' AS table_name, 'name' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(name) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM origins
UNION ALL
SELECT 'products' AS table_name, 'product' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(product) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT product) + MAX(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'coffea' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(coffea) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT coffea) + MAX(CASE WHEN coffea IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'varietal' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(varietal) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT varietal) + MAX(CASE WHEN varietal IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'origin' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(origin) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT origin) + MAX(CASE WHEN origin IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'roast' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(roast) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT roast) + MAX(CASE WHEN roast IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM products
UNION ALL
SELECT 'products' AS table_name, 'decaf' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(decaf) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT decaf) + MAX(CASE WHEN decaf IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM products
UNION ALL
SELECT 'references' AS table_name, 'barcode' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(barcode) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT barcode) + MAX(CASE WHEN barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'product' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(product) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT product) + MAX(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'format' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(format) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT format) + MAX(CASE WHEN format IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'pack_type' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(pack_type) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT pack_type) + MAX(CASE WHEN pack_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'pack_unit' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(pack_unit) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT pack_unit) + MAX(CASE WHEN pack_unit IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'quantity' AS column_name, 'int' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(quantity) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT quantity) + MAX(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'price' AS column_name, 'decimal(12,2)' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(price) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT price) + MAX(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'cur_stock' AS column_name, 'int' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(cur_stock) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT cur_stock) + MAX(CASE WHEN cur_stock IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'min_stock' AS column_name, 'int' AS data_type, 9 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(min_stock) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT min_stock) + MAX(CASE WHEN min_stock IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'references' AS table_name, 'max_stock' AS column_name, 'int' AS data_type, 10 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(max_stock) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT max_stock) + MAX(CASE WHEN max_stock IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM refs
UNION ALL
SELECT 'providers' AS table_name, 'taxid' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(taxid) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT taxid) + MAX(CASE WHEN taxid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'name' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(name) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'person' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(person) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT person) + MAX(CASE WHEN person IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'email' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(email) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT email) + MAX(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'mobile' AS column_name, 'int' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(mobile) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT mobile) + MAX(CASE WHEN mobile IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'bankacc' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bankacc) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bankacc) + MAX(CASE WHEN bankacc IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'address' AS column_name, 'string' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(address) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT address) + MAX(CASE WHEN address IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'country' AS column_name, 'string' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT country) + MAX(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM providers
UNION ALL
SELECT 'supply_lines' AS table_name, 'taxid' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(taxid) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT taxid) + MAX(CASE WHEN taxid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM supply_lines
UNION ALL
SELECT 'supply_lines' AS table_name, 'barcode' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(barcode) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT barcode) + MAX(CASE WHEN barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM supply_lines
UNION ALL
SELECT 'supply_lines' AS table_name, 'cost' AS column_name, 'decimal(10,2)' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(cost) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT cost) + MAX(CASE WHEN cost IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM supply_lines
UNION ALL
SELECT 'replacements' AS table_name, 'taxid' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(taxid) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT taxid) + MAX(CASE WHEN taxid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM repl
UNION ALL
SELECT 'replacements' AS table_name, 'barcode' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(barcode) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT barcode) + MAX(CASE WHEN barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM repl
UNION ALL
SELECT 'replacements' AS table_name, 'orderdate' AS column_name, 'timestamp_ntz' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(orderdate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT orderdate) + MAX(CASE WHEN orderdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM repl
UNION ALL
SELECT 'replacements' AS table_name, 'status' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(status) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT status) + MAX(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM repl
UNION ALL
SELECT 'replacements' AS table_name, 'units' AS column_name, 'int' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(units) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT units) + MAX(CASE WHEN units IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM repl
UNION ALL
SELECT 'replacements' AS table_name, 'deldate' AS column_name, 'timestamp_ntz' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(deldate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT deldate) + MAX(CASE WHEN deldate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM repl
UNION ALL
SELECT 'replacements' AS table_name, 'payment' AS column_name, 'decimal(12,2)' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(payment) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT payment) + MAX(CASE WHEN payment IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM repl
UNION ALL
SELECT 'clients' AS table_name, 'username' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(username) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT username) + MAX(CASE WHEN username IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'reg_datetime' AS column_name, 'timestamp_ntz' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(reg_datetime) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT reg_datetime) + MAX(CASE WHEN reg_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'user_passw' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(user_passw) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT user_passw) + MAX(CASE WHEN user_passw IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'name' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(name) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'surn1' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(surn1) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT surn1) + MAX(CASE WHEN surn1 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'surn2' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(surn2) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT surn2) + MAX(CASE WHEN surn2 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'email' AS column_name, 'string' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(email) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT email) + MAX(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'mobile' AS column_name, 'int' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(mobile) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT mobile) + MAX(CASE WHEN mobile IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'preference' AS column_name, 'string' AS data_type, 9 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(preference) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT preference) + MAX(CASE WHEN preference IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'voucher' AS column_name, 'int' AS data_type, 10 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(voucher) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT voucher) + MAX(CASE WHEN voucher IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'clients' AS table_name, 'voucher_exp' AS column_name, 'timestamp_ntz' AS data_type, 11 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(voucher_exp) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT voucher_exp) + MAX(CASE WHEN voucher_exp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM clients
UNION ALL
SELECT 'posts' AS table_name, 'username' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(username) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT username) + MAX(CASE WHEN username IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'postdate' AS column_name, 'timestamp_ntz' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(postdate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT postdate) + MAX(CASE WHEN postdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'barcode' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(barcode) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT barcode) + MAX(CASE WHEN barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'product' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(product) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT product) + MAX(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'score' AS column_name, 'int' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(score) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT score) + MAX(CASE WHEN score IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'title' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(title) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT title) + MAX(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'text' AS column_name, 'string' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(text) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT text) + MAX(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'likes' AS column_name, 'int' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(likes) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT likes) + MAX(CASE WHEN likes IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'posts' AS table_name, 'endorsed' AS column_name, 'timestamp_ntz' AS data_type, 9 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(endorsed) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT endorsed) + MAX(CASE WHEN endorsed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM posts_m
UNION ALL
SELECT 'anonyposts' AS table_name, 'postdate' AS column_name, 'timestamp_ntz' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(postdate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT postdate) + MAX(CASE WHEN postdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'anonyposts' AS table_name, 'barcode' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(barcode) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT barcode) + MAX(CASE WHEN barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'anonyposts' AS table_name, 'product' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(product) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT product) + MAX(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'anonyposts' AS table_name, 'score' AS column_name, 'int' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(score) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT score) + MAX(CASE WHEN score IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'anonyposts' AS table_name, 'title' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(title) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT title) + MAX(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'anonyposts' AS table_name, 'text' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(text) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT text) + MAX(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'anonyposts' AS table_name, 'likes' AS column_name, 'int' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(likes) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT likes) + MAX(CASE WHEN likes IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'anonyposts' AS table_name, 'endorsed' AS column_name, 'timestamp_ntz' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(endorsed) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT endorsed) + MAX(CASE WHEN endorsed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM anonyposts
UNION ALL
SELECT 'orders_anonym' AS table_name, 'orderdate' AS column_name, 'timestamp_ntz' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(orderdate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT orderdate) + MAX(CASE WHEN orderdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'contact' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(contact) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT contact) + MAX(CASE WHEN contact IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'contact2' AS column_name, 'int' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(contact2) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT contact2) + MAX(CASE WHEN contact2 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_datetime' AS column_name, 'timestamp_ntz' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_datetime) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_datetime) + MAX(CASE WHEN dliv_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'name' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(name) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'surn1' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(surn1) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT surn1) + MAX(CASE WHEN surn1 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'surn2' AS column_name, 'string' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(surn2) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT surn2) + MAX(CASE WHEN surn2 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_waytype' AS column_name, 'string' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_waytype) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_waytype) + MAX(CASE WHEN bill_waytype IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_wayname' AS column_name, 'string' AS data_type, 9 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_wayname) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_wayname) + MAX(CASE WHEN bill_wayname IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_gate' AS column_name, 'string' AS data_type, 10 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_gate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_gate) + MAX(CASE WHEN bill_gate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_block' AS column_name, 'string' AS data_type, 11 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_block) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_block) + MAX(CASE WHEN bill_block IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_stairw' AS column_name, 'string' AS data_type, 12 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_stairw) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_stairw) + MAX(CASE WHEN bill_stairw IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_floor' AS column_name, 'string' AS data_type, 13 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_floor) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_floor) + MAX(CASE WHEN bill_floor IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_door' AS column_name, 'string' AS data_type, 14 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_door) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_door) + MAX(CASE WHEN bill_door IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_zip' AS column_name, 'string' AS data_type, 15 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_zip) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_zip) + MAX(CASE WHEN bill_zip IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_town' AS column_name, 'string' AS data_type, 16 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_town) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_town) + MAX(CASE WHEN bill_town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'bill_country' AS column_name, 'string' AS data_type, 17 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_country) + MAX(CASE WHEN bill_country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_waytype' AS column_name, 'string' AS data_type, 18 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_waytype) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_waytype) + MAX(CASE WHEN dliv_waytype IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_wayname' AS column_name, 'string' AS data_type, 19 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_wayname) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_wayname) + MAX(CASE WHEN dliv_wayname IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_gate' AS column_name, 'string' AS data_type, 20 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_gate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_gate) + MAX(CASE WHEN dliv_gate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_block' AS column_name, 'string' AS data_type, 21 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_block) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_block) + MAX(CASE WHEN dliv_block IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_stairw' AS column_name, 'string' AS data_type, 22 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_stairw) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_stairw) + MAX(CASE WHEN dliv_stairw IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_floor' AS column_name, 'string' AS data_type, 23 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_floor) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_floor) + MAX(CASE WHEN dliv_floor IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_door' AS column_name, 'string' AS data_type, 24 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_door) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_door) + MAX(CASE WHEN dliv_door IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_zip' AS column_name, 'string' AS data_type, 25 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_zip) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_zip) + MAX(CASE WHEN dliv_zip IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_town' AS column_name, 'string' AS data_type, 26 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_town) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_town) + MAX(CASE WHEN dliv_town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'orders_anonym' AS table_name, 'dliv_country' AS column_name, 'string' AS data_type, 27 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_country) + MAX(CASE WHEN dliv_country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'orderdate' AS column_name, 'timestamp_ntz' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(orderdate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT orderdate) + MAX(CASE WHEN orderdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'contact' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(contact) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT contact) + MAX(CASE WHEN contact IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'dliv_town' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_town) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_town) + MAX(CASE WHEN dliv_town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'dliv_country' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_country) + MAX(CASE WHEN dliv_country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'barcode' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(barcode) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT barcode) + MAX(CASE WHEN barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'price' AS column_name, 'decimal(12,2)' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(price) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT price) + MAX(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'quantity' AS column_name, 'int' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(quantity) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT quantity) + MAX(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'pay_type' AS column_name, 'string' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(pay_type) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT pay_type) + MAX(CASE WHEN pay_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'pay_datetime' AS column_name, 'timestamp_ntz' AS data_type, 9 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(pay_datetime) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT pay_datetime) + MAX(CASE WHEN pay_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'card_comp' AS column_name, 'string' AS data_type, 10 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(card_comp) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT card_comp) + MAX(CASE WHEN card_comp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'card_num' AS column_name, 'decimal(20,0)' AS data_type, 11 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(card_num) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT card_num) + MAX(CASE WHEN card_num IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'card_holder' AS column_name, 'string' AS data_type, 12 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(card_holder) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT card_holder) + MAX(CASE WHEN card_holder IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'lines_anonym' AS table_name, 'card_expir' AS column_name, 'timestamp_ntz' AS data_type, 13 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(card_expir) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT card_expir) + MAX(CASE WHEN card_expir IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM lines_anonym
UNION ALL
SELECT 'client_addresses' AS table_name, 'username' AS column_name, 'string' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(username) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT username) + MAX(CASE WHEN username IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'waytype' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(waytype) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT waytype) + MAX(CASE WHEN waytype IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'wayname' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(wayname) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT wayname) + MAX(CASE WHEN wayname IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'gate' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(gate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT gate) + MAX(CASE WHEN gate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'block' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(block) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT block) + MAX(CASE WHEN block IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'stairw' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(stairw) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT stairw) + MAX(CASE WHEN stairw IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'floor' AS column_name, 'string' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(floor) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT floor) + MAX(CASE WHEN floor IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'door' AS column_name, 'string' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(door) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT door) + MAX(CASE WHEN door IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'zip' AS column_name, 'string' AS data_type, 9 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(zip) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT zip) + MAX(CASE WHEN zip IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'town' AS column_name, 'string' AS data_type, 10 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(town) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT town) + MAX(CASE WHEN town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_addresses' AS table_name, 'country' AS column_name, 'string' AS data_type, 11 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT country) + MAX(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_addresses
UNION ALL
SELECT 'client_cards' AS table_name, 'cardnum' AS column_name, 'decimal(20,0)' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(cardnum) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT cardnum) + MAX(CASE WHEN cardnum IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'username' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(username) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT username) + MAX(CASE WHEN username IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'card_comp' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(card_comp) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT card_comp) + MAX(CASE WHEN card_comp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'card_holder' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(card_holder) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT card_holder) + MAX(CASE WHEN card_holder IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'card_expir' AS column_name, 'timestamp_ntz' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(card_expir) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT card_expir) + MAX(CASE WHEN card_expir IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_cards
UNION ALL
SELECT 'orders_clients' AS table_name, 'orderdate' AS column_name, 'timestamp_ntz' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(orderdate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT orderdate) + MAX(CASE WHEN orderdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'orders_clients' AS table_name, 'username' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(username) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT username) + MAX(CASE WHEN username IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'orders_clients' AS table_name, 'town' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(town) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT town) + MAX(CASE WHEN town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'orders_clients' AS table_name, 'country' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT country) + MAX(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'orders_clients' AS table_name, 'dliv_datetime' AS column_name, 'timestamp_ntz' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(dliv_datetime) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT dliv_datetime) + MAX(CASE WHEN dliv_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'orders_clients' AS table_name, 'bill_town' AS column_name, 'string' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_town) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_town) + MAX(CASE WHEN bill_town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'orders_clients' AS table_name, 'bill_country' AS column_name, 'string' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(bill_country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT bill_country) + MAX(CASE WHEN bill_country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'orders_clients' AS table_name, 'discount' AS column_name, 'int' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(discount) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT discount) + MAX(CASE WHEN discount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM orders_clients
UNION ALL
SELECT 'client_lines' AS table_name, 'orderdate' AS column_name, 'timestamp_ntz' AS data_type, 1 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(orderdate) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT orderdate) + MAX(CASE WHEN orderdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'username' AS column_name, 'string' AS data_type, 2 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(username) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT username) + MAX(CASE WHEN username IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'town' AS column_name, 'string' AS data_type, 3 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(town) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT town) + MAX(CASE WHEN town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'country' AS column_name, 'string' AS data_type, 4 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(country) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT country) + MAX(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'barcode' AS column_name, 'string' AS data_type, 5 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(barcode) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT barcode) + MAX(CASE WHEN barcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'price' AS column_name, 'decimal(12,2)' AS data_type, 6 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(price) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT price) + MAX(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'quantity' AS column_name, 'int' AS data_type, 7 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(quantity) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT quantity) + MAX(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'pay_type' AS column_name, 'string' AS data_type, 8 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(pay_type) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT pay_type) + MAX(CASE WHEN pay_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'pay_datetime' AS column_name, 'timestamp_ntz' AS data_type, 9 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(pay_datetime) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT pay_datetime) + MAX(CASE WHEN pay_datetime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
UNION ALL
SELECT 'client_lines' AS table_name, 'cardnum' AS column_name, 'decimal(20,0)' AS data_type, 10 AS position, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT(cardnum) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT cardnum) + MAX(CASE WHEN cardnum IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct FROM client_lines
)
