-- Each varietal's distinct product names, sorted, joined by ', '.
SELECT varietal, string_agg(DISTINCT product, ', ' ORDER BY product) AS trademarks
FROM products WHERE varietal IS NOT NULL AND product IS NOT NULL GROUP BY varietal
