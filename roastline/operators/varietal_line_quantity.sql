-- Lines and mean quantity (NULL as 0) per varietal over 2023, each line once per distinct varietal.
, lines AS (
  SELECT barcode, quantity FROM client_lines
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
  UNION ALL
  SELECT barcode, quantity FROM lines_anonym
  WHERE orderdate BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-01-01 00:00:00'
),
item_varietal AS (SELECT DISTINCT r.barcode, p.varietal FROM refs r JOIN products p ON p.product = r.product)
SELECT v.varietal, CAST(COUNT(*) AS BIGINT) AS n_lines, AVG(COALESCE(l.quantity, 0)) AS avg_quantity
FROM lines l JOIN item_varietal v ON v.barcode = l.barcode GROUP BY v.varietal
