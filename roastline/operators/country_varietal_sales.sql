-- Country x varietal sales for 2023 (both ends included), by literal enumeration
-- of every (product, item, in-window client line, in-window guest line) combination.
, combos AS (
  SELECT p.varietal, COALESCE(c.country, g.dliv_country) AS country,
         c.username, g.contact, c.quantity AS cq, c.price AS cp, g.quantity AS gq, g.price AS gp
  FROM products p
  LEFT JOIN refs r ON r.product = p.product
  LEFT JOIN client_lines c ON c.barcode = r.barcode
       AND c.orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
  LEFT JOIN lines_anonym g ON g.barcode = r.barcode
       AND g.orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
),
grouped AS (
  SELECT country, varietal,
         COUNT(DISTINCT username) + COUNT(DISTINCT contact) AS total_buyers,
         SUM(COALESCE(cq, 0)) + SUM(COALESCE(gq, 0)) AS total_units_sold,
         SUM(COALESCE(cp, 0) * COALESCE(cq, 0)) + SUM(COALESCE(gp, 0) * COALESCE(gq, 0)) AS total_income
  FROM combos GROUP BY country, varietal
  HAVING COUNT(DISTINCT username) + COUNT(DISTINCT contact) > 0
),
country_varietal AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_units_sold DESC, varietal ASC NULLS LAST) AS rn
  FROM grouped
)
SELECT country, varietal, CAST(total_buyers AS BIGINT) AS total_buyers, CAST(total_units_sold AS BIGINT) AS total_units_sold,
       CAST(total_income AS DECIMAL(38,2)) AS total_income, CAST(rn AS INTEGER) AS rn
FROM country_varietal
