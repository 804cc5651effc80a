-- Low-stock items without a draft or placed restocking order.
SELECT l.barcode, l.cur_stock, l.min_stock, l.max_stock, l.max_stock - l.cur_stock AS shortfall,
       CAST((SELECT COUNT(DISTINCT s.taxid) FROM supply_lines s WHERE s.barcode = l.barcode) AS BIGINT) AS n_providers
FROM (SELECT DISTINCT barcode, cur_stock, min_stock, max_stock FROM refs WHERE cur_stock < min_stock) l
WHERE NOT EXISTS (SELECT 1 FROM repl r WHERE r.barcode = l.barcode AND r.status IN ('D', 'P'))
