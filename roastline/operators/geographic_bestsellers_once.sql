-- Best-selling varietal per country over 2023, each line counted once.
, lines AS (
  SELECT barcode, country, username, CAST(NULL AS VARCHAR) AS contact, quantity, price FROM client_lines
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
  UNION ALL
  SELECT barcode, dliv_country, NULL, contact, quantity, price FROM lines_anonym
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
),
item_varietal AS (SELECT DISTINCT r.barcode, p.varietal FROM refs r JOIN products p ON p.product = r.product),
tagged AS (SELECT l.*, v.varietal FROM lines l JOIN item_varietal v ON v.barcode = l.barcode),
grouped AS (
  SELECT country, varietal, COUNT(DISTINCT username) + COUNT(DISTINCT contact) AS total_buyers,
         SUM(COALESCE(quantity, 0)) AS total_units_sold, SUM(COALESCE(price, 0) * COALESCE(quantity, 0)) AS total_income
  FROM tagged WHERE country IS NOT NULL GROUP BY country, varietal
),
winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_units_sold DESC, varietal ASC NULLS LAST) AS rn
    FROM grouped) WHERE rn = 1
),
per_country AS (SELECT varietal, country, SUM(COALESCE(quantity, 0)) AS units FROM tagged GROUP BY varietal, country),
totals AS (SELECT varietal, SUM(units) AS total_units FROM per_country GROUP BY varietal),
reach AS (
  SELECT t.varietal,
         COUNT(DISTINCT CASE WHEN pc.country IS NOT NULL AND pc.units * 100 > t.total_units THEN pc.country END) AS pcc
  FROM totals t JOIN per_country pc ON pc.varietal IS NOT DISTINCT FROM t.varietal GROUP BY t.varietal
),
mean_qty AS (SELECT varietal, AVG(COALESCE(quantity, 0)) AS avg_q FROM tagged GROUP BY varietal),
marks AS (
  SELECT varietal, string_agg(DISTINCT product, ', ' ORDER BY product) AS trademarks
  FROM products WHERE product IS NOT NULL GROUP BY varietal
)
SELECT w.country, w.varietal, CAST(w.total_buyers AS BIGINT) AS total_buyers,
       CAST(w.total_units_sold AS BIGINT) AS total_units_sold, CAST(w.total_income AS DECIMAL(38,2)) AS total_income,
       m.avg_q AS avg_units_sold_per_reference, CAST(re.pcc AS BIGINT) AS potential_consumer_countries, k.trademarks
FROM winners w
JOIN reach re ON re.varietal = w.varietal AND re.pcc >= 1
LEFT JOIN mean_qty m ON m.varietal = w.varietal
LEFT JOIN marks k ON k.varietal = w.varietal
ORDER BY w.total_units_sold DESC
