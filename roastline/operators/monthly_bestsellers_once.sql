-- Top item per month since 2023-07-01 00:00, every line of a catalogued item
-- counted once; benefit uses the item's lowest supply cost.
, lines AS (
  SELECT barcode, orderdate, quantity, price FROM client_lines WHERE orderdate >= TIMESTAMP '2023-07-01 00:00:00'
  UNION ALL
  SELECT barcode, orderdate, quantity, price FROM lines_anonym WHERE orderdate >= TIMESTAMP '2023-07-01 00:00:00'
),
lowest AS (SELECT barcode, MIN(cost) AS min_cost FROM supply_lines GROUP BY barcode),
per_month AS (
  SELECT strftime(l.orderdate, '%Y-%m') AS sale_period, l.barcode,
         COUNT(DISTINCT l.orderdate) AS number_of_purchases, SUM(l.quantity) AS units_sold,
         SUM(l.price * l.quantity) AS total_income, SUM((l.price - c.min_cost) * l.quantity) AS total_benefit
  FROM lines l LEFT JOIN lowest c ON c.barcode = l.barcode
  WHERE l.barcode IN (SELECT barcode FROM refs)
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_period ORDER BY units_sold DESC NULLS LAST, barcode) AS pos
  FROM per_month
)
SELECT sale_period, barcode AS best_selling_reference, CAST(number_of_purchases AS BIGINT) AS number_of_purchases,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(total_income AS DECIMAL(38,2)) AS total_income,
       CAST(total_benefit AS DECIMAL(38,2)) AS total_benefit
FROM ranked WHERE pos = 1 ORDER BY sale_period DESC
