-- Lifetime lines, units, income, buyers and first/last sale per item.
, lines AS (
  SELECT 'client' AS channel, username AS buyer, orderdate, barcode, price, quantity FROM client_lines
  UNION ALL SELECT 'guest', contact, orderdate, barcode, price, quantity FROM lines_anonym
)
SELECT barcode, CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS income,
       CAST(COUNT(DISTINCT CASE WHEN channel = 'client' THEN buyer END)
            + COUNT(DISTINCT CASE WHEN channel = 'guest' THEN buyer END) AS BIGINT) AS n_buyers,
       MIN(orderdate) AS first_sale, MAX(orderdate) AS last_sale
FROM lines WHERE barcode IS NOT NULL GROUP BY barcode
