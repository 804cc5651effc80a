-- Both channels' lines in one shape.
SELECT 'client' AS channel, username AS buyer, orderdate, town, country, barcode, price, quantity, pay_type FROM client_lines
UNION ALL
SELECT 'guest', contact, orderdate, dliv_town, dliv_country, barcode, price, quantity, pay_type FROM lines_anonym
