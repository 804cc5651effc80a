-- Single top item from 2024-02-01 up to 2024-07-01 (excluded), each line once.
, lines AS (
  SELECT barcode, orderdate, quantity, price FROM client_lines
  UNION ALL SELECT barcode, orderdate, quantity, price FROM lines_anonym
),
lowest AS (SELECT barcode, MIN(cost) AS min_cost FROM supply_lines GROUP BY barcode),
per_item AS (
  SELECT l.barcode, SUM(l.quantity) AS units_sold, SUM(l.price * l.quantity) AS total_income,
         SUM((l.price - c.min_cost) * l.quantity) AS total_benefit
  FROM lines l LEFT JOIN lowest c ON c.barcode = l.barcode
  WHERE l.barcode IN (SELECT barcode FROM refs)
    AND l.orderdate >= TIMESTAMP '2024-02-01 00:00:00' AND l.orderdate < TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY l.barcode
)
SELECT barcode AS best_selling_reference, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(total_income AS DECIMAL(38,2)) AS total_income, CAST(total_benefit AS DECIMAL(38,2)) AS total_benefit
FROM per_item ORDER BY units_sold DESC NULLS LAST, barcode LIMIT 1
