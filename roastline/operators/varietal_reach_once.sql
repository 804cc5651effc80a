-- Per varietal: 2023 units, each line once, and countries above 1% of them.
, lines AS (
  SELECT barcode, country, quantity FROM client_lines
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
  UNION ALL
  SELECT barcode, dliv_country, quantity FROM lines_anonym
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
),
item_varietal AS (SELECT DISTINCT r.barcode, p.varietal FROM refs r JOIN products p ON p.product = r.product),
per_country AS (
  SELECT v.varietal, l.country, SUM(COALESCE(l.quantity, 0)) AS units
  FROM lines l JOIN item_varietal v ON v.barcode = l.barcode GROUP BY v.varietal, l.country
),
totals AS (SELECT varietal, SUM(units) AS total_units FROM per_country GROUP BY varietal)
SELECT t.varietal, CAST(t.total_units AS BIGINT) AS total_units,
       CAST(COUNT(DISTINCT CASE WHEN pc.country IS NOT NULL AND pc.units * 100 > t.total_units THEN pc.country END) AS BIGINT)
         AS potential_consumer_countries
FROM totals t JOIN per_country pc ON pc.varietal IS NOT DISTINCT FROM t.varietal
GROUP BY t.varietal, t.total_units
