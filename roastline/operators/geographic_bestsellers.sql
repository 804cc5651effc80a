-- Best-selling varietal per country over 2023 with the established counting:
-- rank-1 rows of the paired country x varietal sales, inner-joined to varietals
-- that reach at least one country above 1%, with the mean line quantity per
-- linking (product, item) pair and the sorted product list.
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
winners AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_units_sold DESC, varietal ASC NULLS LAST) AS rn
    FROM grouped) WHERE rn = 1
),
kept AS (
  SELECT p.varietal, COALESCE(c.country, g.dliv_country) AS country,
         COALESCE(c.quantity, 0) + COALESCE(g.quantity, 0) AS units
  FROM products p
  LEFT JOIN refs r ON r.product = p.product
  LEFT JOIN client_lines c ON c.barcode = r.barcode
  LEFT JOIN lines_anonym g ON g.barcode = r.barcode
  WHERE c.orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
     OR g.orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
),
totals AS (SELECT varietal, SUM(units) AS total_units FROM kept GROUP BY varietal),
per_country AS (SELECT varietal, country, SUM(units) AS units FROM kept GROUP BY varietal, country),
reach AS (
  SELECT t.varietal,
         COUNT(DISTINCT CASE WHEN pc.country IS NOT NULL AND pc.units * 100 > t.total_units THEN pc.country END) AS pcc
  FROM totals t JOIN per_country pc ON pc.varietal IS NOT DISTINCT FROM t.varietal GROUP BY t.varietal
),
mean_qty AS (
  SELECT p.varietal, AVG(COALESCE(x.quantity, 0)) AS avg_q
  FROM (SELECT barcode, quantity FROM client_lines
        WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
        UNION ALL
        SELECT barcode, quantity FROM lines_anonym
        WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00') x
  JOIN refs r ON r.barcode = x.barcode JOIN products p ON p.product = r.product
  GROUP BY p.varietal
),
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
