-- Delivery days of every distinct restocking order with a delivery date.
SELECT taxid, barcode, orderdate, status, date_diff('second', orderdate, deldate) / 86400.0 AS delivery_days
FROM repl WHERE deldate IS NOT NULL
