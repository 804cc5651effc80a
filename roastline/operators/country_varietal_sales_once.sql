-- Country x varietal sales for 2023 (both ends included), each line once in its own country.
, lines AS (
  SELECT barcode, country, username, CAST(NULL AS VARCHAR) AS contact, quantity, price FROM client_lines
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
  UNION ALL
  SELECT barcode, dliv_country, NULL, contact, quantity, price FROM lines_anonym
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
),
item_varietal AS (SELECT DISTINCT r.barcode, p.varietal FROM refs r JOIN products p ON p.product = r.product),
grouped AS (
  SELECT l.country, v.varietal, COUNT(DISTINCT l.username) + COUNT(DISTINCT l.contact) AS total_buyers,
         SUM(COALESCE(l.quantity, 0)) AS total_units_sold,
         SUM(COALESCE(l.price, 0) * COALESCE(l.quantity, 0)) AS total_income
  FROM lines l JOIN item_varietal v ON v.barcode = l.barcode
  WHERE l.country IS NOT NULL
  GROUP BY l.country, v.varietal
),
country_varietal AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_units_sold DESC, varietal ASC NULLS LAST) AS rn
  FROM grouped
)
SELECT country, varietal, CAST(total_buyers AS BIGINT) AS total_buyers, CAST(total_units_sold AS BIGINT) AS total_units_sold,
       CAST(total_income AS DECIMAL(38,2)) AS total_income, CAST(rn AS INTEGER) AS rn
FROM country_varietal
