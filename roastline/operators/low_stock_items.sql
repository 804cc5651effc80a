-- Items whose current stock is below their minimum.
SELECT DISTINCT barcode, cur_stock, min_stock, max_stock FROM refs WHERE cur_stock < min_stock
