-- Per catalogued item since 2023-07-01 00:00: lines, units, income, lowest supply cost and gross margin.
, lines AS (
  SELECT barcode, price, quantity FROM client_lines WHERE orderdate >= TIMESTAMP '2023-07-01 00:00:00'
  UNION ALL SELECT barcode, price, quantity FROM lines_anonym WHERE orderdate >= TIMESTAMP '2023-07-01 00:00:00'
),
lowest AS (SELECT barcode, MIN(cost) AS min_cost FROM supply_lines GROUP BY barcode),
per_item AS (
  SELECT l.barcode, COUNT(*) AS n_lines, SUM(l.quantity) AS units, SUM(l.price * l.quantity) AS income,
         MIN(c.min_cost) AS lowest_cost, SUM((l.price - c.min_cost) * l.quantity) AS margin
  FROM lines l LEFT JOIN lowest c ON c.barcode = l.barcode
  WHERE l.barcode IN (SELECT barcode FROM refs)
  GROUP BY l.barcode
)
SELECT barcode, CAST(n_lines AS BIGINT) AS n_lines, CAST(units AS BIGINT) AS units,
       CAST(income AS DECIMAL(38,2)) AS income, lowest_cost, CAST(margin AS DECIMAL(38,2)) AS margin,
       CASE WHEN income <> 0 THEN CAST(margin AS DOUBLE) / CAST(income AS DOUBLE) END AS margin_rate
FROM per_item
