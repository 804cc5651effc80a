-- Top item per month since 2023-07-01 00:00 (as_of 2024-07-01 12:00 minus 12
-- months at midnight), counting every line once per references row of its item
-- times once per supply line (at least once), by literal joins.
, counted AS (
  SELECT x.barcode, x.orderdate, x.quantity, x.price, s.cost
  FROM (SELECT barcode, orderdate, quantity, price FROM client_lines
        UNION ALL SELECT barcode, orderdate, quantity, price FROM lines_anonym) x
  JOIN refs r ON r.barcode = x.barcode
  LEFT JOIN supply_lines s ON s.barcode = r.barcode
  WHERE x.orderdate >= TIMESTAMP '2023-07-01 00:00:00'
),
per_month AS (
  SELECT strftime(orderdate, '%Y-%m') AS sale_period, barcode,
         COUNT(DISTINCT orderdate) AS number_of_purchases, SUM(quantity) AS units_sold,
         SUM(price * quantity) AS total_income,
         SUM(price * quantity) - SUM(cost * quantity) AS total_benefit
  FROM counted GROUP BY 1, 2
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_period ORDER BY units_sold DESC NULLS LAST, barcode) AS pos
  FROM per_month
)
SELECT sale_period, barcode AS best_selling_reference, CAST(number_of_purchases AS BIGINT) AS number_of_purchases,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(total_income AS DECIMAL(38,2)) AS total_income,
       CAST(total_benefit AS DECIMAL(38,2)) AS total_benefit
FROM ranked WHERE pos = 1 ORDER BY sale_period DESC
