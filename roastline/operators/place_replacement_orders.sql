-- The restocking table after placing drafts of low-stock items at 2024-07-01 12:00:00.
, low AS (
  SELECT barcode, MIN(max_stock - cur_stock) AS units, COUNT(DISTINCT max_stock - cur_stock) AS variants
  FROM refs WHERE cur_stock < min_stock GROUP BY barcode
),
candidates AS (
  SELECT d.* FROM repl d JOIN low l ON l.barcode = d.barcode AND l.variants = 1 WHERE d.status = 'D'
),
per_key AS (SELECT taxid, barcode, COUNT(*) AS n FROM candidates GROUP BY taxid, barcode),
placeable AS (
  SELECT c.* FROM candidates c JOIN per_key k ON k.taxid = c.taxid AND k.barcode = c.barcode
  WHERE k.n = 1 AND NOT EXISTS (
    SELECT 1 FROM repl e WHERE e.taxid = c.taxid AND e.barcode = c.barcode
      AND e.orderdate = TIMESTAMP '2024-07-01 12:00:00')
)
SELECT DISTINCT * FROM (
  (SELECT taxid, barcode, orderdate, status, units, deldate, payment FROM repl
   EXCEPT ALL
   SELECT taxid, barcode, orderdate, status, units, deldate, payment FROM placeable)
  UNION ALL
  SELECT p.taxid, p.barcode, TIMESTAMP '2024-07-01 12:00:00', 'P', CAST(l.units AS INTEGER), p.deldate, p.payment
  FROM placeable p JOIN low l ON l.barcode = p.barcode
)
