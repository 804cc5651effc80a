-- Lines, units and income per month and item over both channels' loaded lines.
, lines AS (
  SELECT orderdate, barcode, price, quantity FROM client_lines
  UNION ALL SELECT orderdate, barcode, price, quantity FROM lines_anonym
)
SELECT strftime(orderdate, '%Y-%m') AS month, barcode, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS income
FROM lines GROUP BY strftime(orderdate, '%Y-%m'), barcode
