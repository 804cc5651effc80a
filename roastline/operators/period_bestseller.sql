-- Single top item from 2024-02-01 up to 2024-07-01 (excluded), counting each
-- line once per references row times once per supply line (at least once).
, counted AS (
  SELECT x.barcode, x.quantity, x.price, s.cost
  FROM (SELECT barcode, orderdate, quantity, price FROM client_lines
        UNION ALL SELECT barcode, orderdate, quantity, price FROM lines_anonym) x
  JOIN refs r ON r.barcode = x.barcode
  LEFT JOIN supply_lines s ON s.barcode = r.barcode
  WHERE x.orderdate >= TIMESTAMP '2024-02-01 00:00:00' AND x.orderdate < TIMESTAMP '2024-07-01 00:00:00'
),
per_item AS (
  SELECT barcode, SUM(quantity) AS units_sold, SUM(price * quantity) AS total_income,
         SUM(price * quantity) - SUM(cost * quantity) AS total_benefit
  FROM counted GROUP BY barcode
)
SELECT barcode AS best_selling_reference, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(total_income AS DECIMAL(38,2)) AS total_income, CAST(total_benefit AS DECIMAL(38,2)) AS total_benefit
FROM per_item ORDER BY units_sold DESC NULLS LAST, barcode LIMIT 1
