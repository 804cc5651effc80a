-- The loaded products table.
SELECT * FROM products
