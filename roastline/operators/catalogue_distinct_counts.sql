-- Headline distinct counts of the loaded model.
SELECT 'client_barcodes' AS measure, CAST(COUNT(DISTINCT barcode) AS BIGINT) AS n FROM client_lines
UNION ALL SELECT 'guest_barcodes', COUNT(DISTINCT barcode) FROM lines_anonym
UNION ALL SELECT 'client_countries', COUNT(DISTINCT country) FROM client_lines
UNION ALL SELECT 'guest_countries', COUNT(DISTINCT dliv_country) FROM lines_anonym
UNION ALL SELECT 'varietals', COUNT(DISTINCT varietal) FROM products
UNION ALL SELECT 'origins', COUNT(DISTINCT origin) FROM products
UNION ALL SELECT 'products', COUNT(DISTINCT product) FROM products
