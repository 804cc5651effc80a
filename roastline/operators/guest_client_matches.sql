-- Guest orders whose contact is a client's e-mail (case and blanks ignored) or mobile.
, matched AS (
  SELECT DISTINCT o.*, c.username FROM orders_anonym o JOIN clients c
    ON (c.email IS NOT NULL AND lower(trim(o.contact)) = lower(trim(c.email)))
    OR (c.mobile IS NOT NULL AND o.contact = CAST(c.mobile AS VARCHAR))
)
SELECT contact, username, CAST(COUNT(*) AS BIGINT) AS n_orders, MIN(orderdate) AS first_order, MAX(orderdate) AS last_order
FROM matched GROUP BY contact, username
