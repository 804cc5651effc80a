-- Per varietal: units of combinations kept because either line lies in 2023,
-- and the number of countries above 1% of them, by literal enumeration over all dates.
, kept AS (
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
per_country AS (SELECT varietal, country, SUM(units) AS units FROM kept GROUP BY varietal, country)
SELECT t.varietal, CAST(t.total_units AS BIGINT) AS total_units,
       CAST(COUNT(DISTINCT CASE WHEN pc.country IS NOT NULL AND pc.units * 100 > t.total_units THEN pc.country END) AS BIGINT)
         AS potential_consumer_countries
FROM totals t LEFT JOIN per_country pc ON pc.varietal IS NOT DISTINCT FROM t.varietal
GROUP BY t.varietal, t.total_units
