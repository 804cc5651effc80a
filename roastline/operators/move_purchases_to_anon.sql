-- Guest lines after moving every requested client's orders and lines: a moved
-- line keeps the client's contact and the card's details; it is quarantined
-- when its guest key is taken, is not the first of its key (lines of kept
-- headers first, then the lowest username, then the lowest row), or its user has
-- no kept header for it. Of several matching clients or cards the lowest counts.
, users AS (
  SELECT DISTINCT rtrim(username) AS username FROM client_deletions
  WHERE rtrim(username) IN (SELECT username FROM clients)
),
who AS (
  SELECT username, COALESCE(email, CAST(mobile AS VARCHAR)) AS contact FROM clients
  WHERE username IN (SELECT username FROM users)
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY username ORDER BY reg_datetime NULLS FIRST, user_passw NULLS FIRST, name NULLS FIRST, surn1 NULLS FIRST,
                                   surn2 NULLS FIRST, email NULLS FIRST, mobile NULLS FIRST) = 1
),
cards AS (
  SELECT * FROM client_cards
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY username, cardnum ORDER BY card_comp NULLS FIRST, card_holder NULLS FIRST, card_expir NULLS FIRST) = 1
),
headers AS (
  SELECT o.username, o.orderdate, w.contact, o.town AS dliv_town, o.country AS dliv_country
  FROM orders_clients o JOIN who w ON w.username = o.username
),
header_flags AS (
  SELECT h.*,
         ROW_NUMBER() OVER (PARTITION BY orderdate, contact, dliv_town, dliv_country ORDER BY username) AS pos,
         EXISTS (SELECT 1 FROM orders_anonym a WHERE a.orderdate IS NOT DISTINCT FROM h.orderdate
                 AND a.contact IS NOT DISTINCT FROM h.contact AND a.dliv_town IS NOT DISTINCT FROM h.dliv_town
                 AND a.dliv_country IS NOT DISTINCT FROM h.dliv_country) AS taken
  FROM headers h
),
kept_headers AS (
  SELECT DISTINCT username, orderdate, dliv_town, dliv_country FROM header_flags WHERE pos = 1 AND NOT taken
),
moved AS (
  SELECT l.username, l.orderdate, w.contact, l.town AS dliv_town, l.country AS dliv_country, l.barcode, l.price,
         l.quantity, l.pay_type, l.pay_datetime, k.card_comp, l.cardnum AS card_num, k.card_holder, k.card_expir,
         NOT EXISTS (SELECT 1 FROM kept_headers b WHERE b.username = l.username AND b.orderdate IS NOT DISTINCT FROM l.orderdate
                 AND b.dliv_town IS NOT DISTINCT FROM l.town AND b.dliv_country IS NOT DISTINCT FROM l.country) AS bad
  FROM client_lines l JOIN who w ON w.username = l.username
  LEFT JOIN cards k ON k.cardnum = l.cardnum AND k.username = l.username
),
flagged AS (
  SELECT m.*,
         ROW_NUMBER() OVER (PARTITION BY orderdate, contact, dliv_town, dliv_country, barcode
                            ORDER BY bad, username, price NULLS FIRST, quantity NULLS FIRST, pay_type NULLS FIRST,
                                     pay_datetime NULLS FIRST, card_comp NULLS FIRST, card_num NULLS FIRST,
                                     card_holder NULLS FIRST, card_expir NULLS FIRST) AS pos,
         EXISTS (SELECT 1 FROM lines_anonym a WHERE a.orderdate IS NOT DISTINCT FROM m.orderdate
                 AND a.contact IS NOT DISTINCT FROM m.contact AND a.dliv_town IS NOT DISTINCT FROM m.dliv_town
                 AND a.dliv_country IS NOT DISTINCT FROM m.dliv_country AND a.barcode IS NOT DISTINCT FROM m.barcode) AS taken
  FROM moved m
)
SELECT * FROM lines_anonym
UNION ALL
SELECT orderdate, contact, dliv_town, dliv_country, barcode, price, quantity, pay_type, pay_datetime, card_comp, card_num,
       card_holder, card_expir
FROM flagged WHERE pos = 1 AND NOT taken AND NOT bad
