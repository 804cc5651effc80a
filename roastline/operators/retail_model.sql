-- The 16-table retail model loaded from the raw feeds, as DuckDB common table
-- expressions over views named catalogue, trolley, posts and replacements.
-- Query files continue this WITH clause with ", name AS (...)" and a SELECT.
-- Model tables whose names clash with the raw views or with SQL keywords are
-- named refs (references), posts_m (posts) and repl (replacements).
WITH
cat AS (SELECT NULLIF(RTRIM(COLUMNS(*)), '') FROM catalogue),
tro AS (SELECT NULLIF(RTRIM(COLUMNS(*)), '') FROM trolley),
pst AS (SELECT NULLIF(RTRIM(COLUMNS(*)), '') FROM posts),
trp AS (
  SELECT t.*,
    CASE WHEN NOT regexp_full_match(replace(orderdate, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN NULL
         WHEN ordertime IS NULL THEN try_strptime(replace(orderdate, ' ', ''), '%Y/%m/%d')
         WHEN regexp_full_match(upper(replace(ordertime, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)')
           THEN try_strptime(replace(orderdate, ' ', '') || ' ' || upper(replace(ordertime, ' ', '')), '%Y/%m/%d %I:%M:%S%p')
    END AS o_ts,
    CASE WHEN NOT regexp_full_match(replace(dliv_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN NULL
         WHEN dliv_time IS NULL THEN try_strptime(replace(dliv_date, ' ', ''), '%Y/%m/%d')
         WHEN regexp_full_match(upper(replace(dliv_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)')
           THEN try_strptime(replace(dliv_date, ' ', '') || ' ' || upper(replace(dliv_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p')
    END AS d_ts,
    CASE WHEN NOT regexp_full_match(replace(reg_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN NULL
         WHEN reg_time IS NULL THEN try_strptime(replace(reg_date, ' ', ''), '%Y/%m/%d')
         WHEN regexp_full_match(upper(replace(reg_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)')
           THEN try_strptime(replace(reg_date, ' ', '') || ' ' || upper(replace(reg_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p')
    END AS r_ts,
    CASE WHEN NOT regexp_full_match(replace(payment_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN NULL
         WHEN payment_time IS NULL THEN try_strptime(replace(payment_date, ' ', ''), '%Y/%m/%d')
         WHEN regexp_full_match(upper(replace(payment_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)')
           THEN try_strptime(replace(payment_date, ' ', '') || ' ' || upper(replace(payment_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p')
    END AS p_ts,
    CASE WHEN regexp_full_match(split_part(base_price, ' ', 1), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
         THEN TRY_CAST(split_part(base_price, ' ', 1) AS DECIMAL(12,2)) END AS price_d,
    CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(TRY_CAST(TRY_CAST(quantity AS DECIMAL(38,6)) AS DECIMAL(38,0)) AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(card_number, '[+-]?[0-9]+') THEN TRY_CAST(card_number AS DECIMAL(20,0)) END AS card_num,
    CASE WHEN regexp_full_match(card_expiratn, '[0-9]{2}/[0-9]{2}')
         THEN try(make_timestamp(2000 + CAST(substr(card_expiratn, 4, 2) AS INTEGER),
                                 CAST(substr(card_expiratn, 1, 2) AS INTEGER), 1, 0, 0, 0)) END AS card_exp,
    CASE WHEN regexp_full_match(client_mobile, '[+-]?[0-9]+') THEN TRY_CAST(client_mobile AS INTEGER) END AS mobile_i,
    COALESCE(client_email, client_mobile) AS contact_t
  FROM tro t
),
varietals AS (SELECT DISTINCT varietal AS name FROM cat WHERE varietal IS NOT NULL),
origins AS (SELECT DISTINCT origin AS name FROM cat WHERE origin IS NOT NULL),
products AS (
  SELECT product, substr(coffea, 1, 1) AS coffea, varietal, origin, upper(substr(roasting, 1, 1)) AS roast,
         upper(substr(decaf, 1, 1)) AS decaf
  FROM cat
  UNION
  SELECT product, substr(coffea, 1, 1), varietal, origin, upper(substr(roasting, 1, 1)),
         CASE WHEN starts_with(dcafprocess, '-') THEN 'N' ELSE 'Y' END
  FROM tro
  WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM cat WHERE product IS NOT NULL)
),
refs AS (
  SELECT barcode, NULLIF(TRIM(product), '') AS product,
         CASE WHEN format = 'raw bean' THEN 'B' ELSE upper(substr(format, 1, 1)) END AS format,
         NULLIF(split_part(packaging, ' ', 1), '') AS pack_type,
         NULLIF(regexp_extract(packaging, '^[^ ]* [^ ]* (.*)$', 1), '') AS pack_unit,
         CASE WHEN regexp_full_match(split_part(packaging, ' ', 2), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(packaging, ' ', 2) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(split_part(retail_price, ' ', 1), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
              THEN TRY_CAST(split_part(retail_price, ' ', 1) AS DECIMAL(12,2)) END AS price,
         CASE WHEN regexp_full_match(cur_stock, '[+-]?[0-9]+') THEN TRY_CAST(cur_stock AS INTEGER) END AS cur_stock,
         CASE WHEN regexp_full_match(min_stock, '[+-]?[0-9]+') THEN TRY_CAST(min_stock AS INTEGER) END AS min_stock,
         CASE WHEN regexp_full_match(max_stock, '[+-]?[0-9]+') THEN TRY_CAST(max_stock AS INTEGER) END AS max_stock
  FROM cat WHERE barcode IS NOT NULL
  UNION
  SELECT barcode, NULLIF(TRIM(product), ''),
         CASE WHEN prodtype = 'raw bean' THEN 'B' ELSE upper(substr(prodtype, 1, 1)) END,
         NULLIF(split_part(packaging, ' ', 1), ''),
         NULLIF(regexp_extract(packaging, '^[^ ]* [^ ]* (.*)$', 1), ''),
         CASE WHEN regexp_full_match(split_part(packaging, ' ', 2), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(packaging, ' ', 2) AS INTEGER) END,
         price_d, 0, 5, 15
  FROM trp
  WHERE barcode IS NOT NULL AND barcode NOT IN (SELECT barcode FROM cat WHERE barcode IS NOT NULL)
),
providers AS (
  SELECT DISTINCT prov_taxid AS taxid, supplier AS name, prov_person AS person, prov_email AS email,
         CASE WHEN regexp_full_match(prov_mobile, '[+-]?[0-9]+') THEN TRY_CAST(prov_mobile AS INTEGER) END AS mobile,
         prov_bankacc AS bankacc, prov_address AS address, prov_country AS country
  FROM cat WHERE prov_taxid IS NOT NULL
),
supply_lines AS (
  SELECT prov_taxid AS taxid, barcode,
         MIN(CASE WHEN regexp_full_match(split_part(cost_price, ' ', 1), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
                  THEN TRY_CAST(split_part(cost_price, ' ', 1) AS DECIMAL(10,2)) END) AS cost
  FROM cat WHERE prov_taxid IS NOT NULL AND barcode IS NOT NULL
  GROUP BY prov_taxid, barcode
),
repl AS (SELECT DISTINCT taxid, barcode, orderdate, status, units, deldate, payment FROM replacements),
clients AS (
  SELECT DISTINCT username, r_ts AS reg_datetime, user_passw, client_name AS name, client_surn1 AS surn1,
         client_surn2 AS surn2, client_email AS email, mobile_i AS mobile,
         CASE WHEN client_email IS NOT NULL THEN 'EMAIL' ELSE 'SMS' END AS preference,
         0 AS voucher, CAST(NULL AS TIMESTAMP) AS voucher_exp
  FROM trp WHERE username IS NOT NULL
),
posts_m AS (
  SELECT DISTINCT username,
    CASE WHEN NOT regexp_full_match(replace(post_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN NULL
         WHEN post_time IS NULL THEN try_strptime(replace(post_date, ' ', ''), '%Y/%m/%d')
         WHEN regexp_full_match(upper(replace(post_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)')
           THEN try_strptime(replace(post_date, ' ', '') || ' ' || upper(replace(post_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p')
    END AS postdate,
    barcode, product,
    CASE WHEN regexp_full_match(score, '[+-]?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS score,
    title, text,
    CASE WHEN regexp_full_match(likes, '[+-]?[0-9]+') THEN TRY_CAST(likes AS INTEGER) END AS likes,
    CAST(NULL AS TIMESTAMP) AS endorsed
  FROM pst WHERE product IN (SELECT product FROM refs WHERE product IS NOT NULL)
),
anonyposts AS (SELECT * FROM posts_m WHERE false),
orders_anonym AS (
  SELECT DISTINCT o_ts AS orderdate, contact_t AS contact, CASE WHEN client_email IS NOT NULL THEN mobile_i END AS contact2,
         d_ts AS dliv_datetime, client_name AS name, client_surn1 AS surn1, client_surn2 AS surn2,
         bill_waytype, bill_wayname, bill_gate, bill_block, bill_stairw, bill_floor, bill_door, bill_zip, bill_town, bill_country,
         dliv_waytype, dliv_wayname, dliv_gate, dliv_block, dliv_stairw, dliv_floor, dliv_door, dliv_zip, dliv_town, dliv_country
  FROM trp WHERE username IS NULL
),
lines_anonym AS (
  SELECT DISTINCT o_ts AS orderdate, contact_t AS contact, dliv_town, dliv_country, barcode, price_d AS price,
         qty AS quantity, payment_type AS pay_type, p_ts AS pay_datetime, card_company AS card_comp,
         card_num, card_holder, card_exp AS card_expir
  FROM trp WHERE username IS NULL
),
bill_addr AS (
  SELECT DISTINCT username, bill_waytype AS waytype, bill_wayname AS wayname, bill_gate AS gate, bill_block AS block,
         bill_stairw AS stairw, bill_floor AS floor, bill_door AS door, bill_zip AS zip, bill_town AS town,
         bill_country AS country
  FROM trp WHERE username IS NOT NULL
),
dliv_addr AS (
  SELECT DISTINCT username, dliv_waytype AS waytype, dliv_wayname AS wayname, dliv_gate AS gate, dliv_block AS block,
         dliv_stairw AS stairw, dliv_floor AS floor, dliv_door AS door, dliv_zip AS zip, dliv_town AS town,
         dliv_country AS country
  FROM trp WHERE username IS NOT NULL
),
client_addresses AS (
  SELECT * FROM bill_addr
  UNION
  SELECT * FROM dliv_addr d
  WHERE NOT EXISTS (
    SELECT 1 FROM bill_addr b
    WHERE b.username = d.username
      AND (d.town IS NULL OR b.town IS NULL OR b.town = d.town)
      AND (d.country IS NULL OR b.country IS NULL OR b.country = d.country))
),
client_cards AS (
  SELECT DISTINCT card_num AS cardnum, username, card_company AS card_comp, card_holder, card_exp AS card_expir
  FROM trp WHERE username IS NOT NULL AND card_num IS NOT NULL
),
orders_clients AS (
  SELECT DISTINCT o_ts AS orderdate, username, dliv_town AS town, dliv_country AS country, d_ts AS dliv_datetime,
         bill_town, bill_country, 0 AS discount
  FROM trp WHERE username IS NOT NULL
),
client_lines AS (
  SELECT DISTINCT o_ts AS orderdate, username, dliv_town AS town, dliv_country AS country, barcode, price_d AS price,
         qty AS quantity, payment_type AS pay_type, p_ts AS pay_datetime, card_num AS cardnum
  FROM trp WHERE username IS NOT NULL
)
