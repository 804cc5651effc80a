-- Printable provider report: six header lines, then one line per supplied item
-- in barcode and product order; money and means with two decimals, half up.
-- A tax id with several sets of details prints a header for each.
, counted AS (
  SELECT taxid, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'F') AS f,
         AVG(CASE WHEN deldate IS NOT NULL THEN date_diff('second', orderdate, deldate) / 86400.0 END) AS d
  FROM repl WHERE status IN ('P', 'F') AND orderdate >= TIMESTAMP '2023-07-01 12:00:00'
  GROUP BY taxid
),
summary AS (
  SELECT DISTINCT p.taxid, p.name, p.address, p.country, COALESCE(c.n, 0) AS total_orders,
         COALESCE(c.f, 0) AS total_fulfilled, c.d AS avg_delivery_period
  FROM providers p LEFT JOIN counted c ON c.taxid = p.taxid
),
costs AS (
  SELECT DISTINCT s.taxid, r.product, s.barcode, s.cost AS current_cost,
         (SELECT MIN(x.cost) FROM supply_lines x WHERE x.barcode = s.barcode) AS min_cost,
         (SELECT MAX(x.cost) FROM supply_lines x WHERE x.barcode = s.barcode) AS max_cost,
         (SELECT AVG(ABS(x.cost - s.cost)) FROM supply_lines x WHERE x.barcode = s.barcode) AS avg_cost_diff
  FROM supply_lines s JOIN refs r ON r.barcode = s.barcode
  WHERE r.product IN (SELECT product FROM products WHERE product IS NOT NULL)
    AND s.taxid IN (SELECT taxid FROM summary)
),
item_lines AS (
  SELECT taxid, product, barcode,
         'Product: ' || COALESCE(product, '') || ', Barcode: ' || COALESCE(barcode, '')
         || ', Current Cost: ' || COALESCE(CAST(CAST(ROUND(CAST(current_cost AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS VARCHAR), '')
         || ', Min Cost: ' || COALESCE(CAST(CAST(ROUND(CAST(min_cost AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS VARCHAR), '')
         || ', Max Cost: ' || COALESCE(CAST(CAST(ROUND(CAST(max_cost AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS VARCHAR), '')
         || ', Avg Cost Diff: ' || COALESCE(CAST(CAST(ROUND(CAST(avg_cost_diff AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS VARCHAR), '')
         AS line
  FROM costs
),
headers AS (
  SELECT *, 6 * (ROW_NUMBER() OVER (
    PARTITION BY taxid ORDER BY name NULLS FIRST, address NULLS FIRST, country NULLS FIRST) - 1) AS above
  FROM summary
)
SELECT taxid, CAST(above + 1 AS INTEGER) AS line_no, 'Provider Name: ' || COALESCE(name, '') AS line FROM headers
UNION ALL SELECT taxid, CAST(above + 2 AS INTEGER), 'Address: ' || COALESCE(address, '') FROM headers
UNION ALL SELECT taxid, CAST(above + 3 AS INTEGER), 'Country: ' || COALESCE(country, '') FROM headers
UNION ALL SELECT taxid, CAST(above + 4 AS INTEGER), 'Total Orders Placed in Last Year: ' || CAST(total_orders AS VARCHAR) FROM headers
UNION ALL SELECT taxid, CAST(above + 5 AS INTEGER), 'Total Orders Fulfilled in Last Year: ' || CAST(total_fulfilled AS VARCHAR) FROM headers
UNION ALL SELECT taxid, CAST(above + 6 AS INTEGER), 'Average Delivery Period for Fulfilled Orders: '
    || COALESCE(CAST(CAST(ROUND(CAST(avg_delivery_period AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS VARCHAR), '') || ' days'
  FROM headers
UNION ALL SELECT taxid, CAST((SELECT 6 * COUNT(*) FROM summary s WHERE s.taxid = i.taxid) + ROW_NUMBER() OVER (PARTITION BY taxid ORDER BY barcode, product, line) AS INTEGER), line
  FROM item_lines i
