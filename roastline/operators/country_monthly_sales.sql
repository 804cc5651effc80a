-- Lines, units, income and buyers per delivery country and month.
, lines AS (
  SELECT 'client' AS channel, username AS buyer, orderdate, country, price, quantity FROM client_lines
  UNION ALL SELECT 'guest', contact, orderdate, dliv_country, price, quantity FROM lines_anonym
)
SELECT country, strftime(orderdate, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS income,
       CAST(COUNT(DISTINCT CASE WHEN channel = 'client' THEN buyer END)
            + COUNT(DISTINCT CASE WHEN channel = 'guest' THEN buyer END) AS BIGINT) AS n_buyers
FROM lines GROUP BY country, strftime(orderdate, '%Y-%m')
