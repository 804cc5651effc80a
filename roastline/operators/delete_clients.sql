-- Row counts of the 16 tables after deleting every requested client: purchases
-- and posts move to the guest tables; a moved row whose guest key is taken, or
-- is not the first of its key (lowest username, then lowest row), is
-- quarantined, and so are the lines of a quarantined header.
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
moved_lines AS (
  SELECT l.username, l.orderdate, w.contact, l.town AS dliv_town, l.country AS dliv_country, l.barcode,
         NOT EXISTS (SELECT 1 FROM kept_headers b WHERE b.username = l.username AND b.orderdate IS NOT DISTINCT FROM l.orderdate
                 AND b.dliv_town IS NOT DISTINCT FROM l.town AND b.dliv_country IS NOT DISTINCT FROM l.country) AS bad
  FROM client_lines l JOIN who w ON w.username = l.username
  LEFT JOIN cards k ON k.cardnum = l.cardnum AND k.username = l.username
),
line_flags AS (
  SELECT m.*,
         ROW_NUMBER() OVER (PARTITION BY orderdate, contact, dliv_town, dliv_country, barcode ORDER BY bad, username) AS pos,
         EXISTS (SELECT 1 FROM lines_anonym a WHERE a.orderdate IS NOT DISTINCT FROM m.orderdate
                 AND a.contact IS NOT DISTINCT FROM m.contact AND a.dliv_town IS NOT DISTINCT FROM m.dliv_town
                 AND a.dliv_country IS NOT DISTINCT FROM m.dliv_country AND a.barcode IS NOT DISTINCT FROM m.barcode) AS taken
  FROM moved_lines m
),
moved_posts AS (
  SELECT p.postdate, ROW_NUMBER() OVER (PARTITION BY p.postdate ORDER BY p.username) AS pos,
         EXISTS (SELECT 1 FROM anonyposts a WHERE a.postdate IS NOT DISTINCT FROM p.postdate) AS taken
  FROM posts_m p WHERE p.username IN (SELECT username FROM users)
)
SELECT 'varietals' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM varietals
UNION ALL SELECT 'origins', COUNT(*) FROM origins
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'references', COUNT(*) FROM refs
UNION ALL SELECT 'providers', COUNT(*) FROM providers
UNION ALL SELECT 'supply_lines', COUNT(*) FROM supply_lines
UNION ALL SELECT 'replacements', COUNT(*) FROM repl
UNION ALL SELECT 'clients', COUNT(*) FROM clients WHERE username NOT IN (SELECT username FROM users)
UNION ALL SELECT 'posts', COUNT(*) FROM posts_m WHERE username IS NULL OR username NOT IN (SELECT username FROM users)
UNION ALL SELECT 'anonyposts', (SELECT COUNT(*) FROM anonyposts) + (SELECT COUNT(*) FROM moved_posts WHERE pos = 1 AND NOT taken)
UNION ALL SELECT 'orders_anonym', (SELECT COUNT(*) FROM orders_anonym) + (SELECT COUNT(*) FROM header_flags WHERE pos = 1 AND NOT taken)
UNION ALL SELECT 'lines_anonym', (SELECT COUNT(*) FROM lines_anonym) + (SELECT COUNT(*) FROM line_flags WHERE pos = 1 AND NOT taken AND NOT bad)
UNION ALL SELECT 'client_addresses', COUNT(*) FROM client_addresses WHERE username IS NULL OR username NOT IN (SELECT username FROM users)
UNION ALL SELECT 'client_cards', COUNT(*) FROM client_cards WHERE username IS NULL OR username NOT IN (SELECT username FROM users)
UNION ALL SELECT 'orders_clients', COUNT(*) FROM orders_clients WHERE username IS NULL OR username NOT IN (SELECT username FROM users)
UNION ALL SELECT 'client_lines', COUNT(*) FROM client_lines WHERE username IS NULL OR username NOT IN (SELECT username FROM users)
