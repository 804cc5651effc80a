-- Each provider's cost of each item it supplies against the item's min, max and mean absolute gap.
SELECT DISTINCT s.taxid, r.product, s.barcode, s.cost AS current_cost,
       (SELECT MIN(x.cost) FROM supply_lines x WHERE x.barcode = s.barcode) AS min_cost,
       (SELECT MAX(x.cost) FROM supply_lines x WHERE x.barcode = s.barcode) AS max_cost,
       (SELECT AVG(ABS(x.cost - s.cost)) FROM supply_lines x WHERE x.barcode = s.barcode) AS avg_cost_diff
FROM supply_lines s JOIN refs r ON r.barcode = s.barcode
WHERE r.product IN (SELECT product FROM products WHERE product IS NOT NULL)
