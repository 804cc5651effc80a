-- Cleaned staging values that are present but fail their declared text format.
SELECT 'catalogue' AS table_name, 'retail_price' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(retail_price) AS example FROM cat WHERE retail_price IS NOT NULL AND (NOT regexp_full_match(split_part(retail_price, ' ', 1), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') OR TRY_CAST(split_part(retail_price, ' ', 1) AS DECIMAL(38,2)) IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'catalogue' AS table_name, 'cost_price' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(cost_price) AS example FROM cat WHERE cost_price IS NOT NULL AND (NOT regexp_full_match(split_part(cost_price, ' ', 1), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') OR TRY_CAST(split_part(cost_price, ' ', 1) AS DECIMAL(38,2)) IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'catalogue' AS table_name, 'cur_stock' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(cur_stock) AS example FROM cat WHERE cur_stock IS NOT NULL AND (NOT regexp_full_match(cur_stock, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'catalogue' AS table_name, 'min_stock' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(min_stock) AS example FROM cat WHERE min_stock IS NOT NULL AND (NOT regexp_full_match(min_stock, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'catalogue' AS table_name, 'max_stock' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(max_stock) AS example FROM cat WHERE max_stock IS NOT NULL AND (NOT regexp_full_match(max_stock, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'catalogue' AS table_name, 'prov_mobile' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(prov_mobile) AS example FROM cat WHERE prov_mobile IS NOT NULL AND (NOT regexp_full_match(prov_mobile, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'catalogue' AS table_name, 'packaging' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(packaging) AS example FROM cat WHERE packaging IS NOT NULL AND (NOT regexp_full_match(packaging, '[^ ]+ [^ ]+ .+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'reg_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(reg_date) AS example FROM tro WHERE reg_date IS NOT NULL AND (NOT regexp_full_match(replace(reg_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') OR try_strptime(replace(reg_date, ' ', ''), '%Y/%m/%d') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'reg_time' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(reg_time) AS example FROM tro WHERE reg_time IS NOT NULL AND (NOT regexp_full_match(upper(replace(reg_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)') OR try_strptime('2000/01/01 ' || upper(replace(reg_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'orderdate' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(orderdate) AS example FROM tro WHERE orderdate IS NOT NULL AND (NOT regexp_full_match(replace(orderdate, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') OR try_strptime(replace(orderdate, ' ', ''), '%Y/%m/%d') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'ordertime' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(ordertime) AS example FROM tro WHERE ordertime IS NOT NULL AND (NOT regexp_full_match(upper(replace(ordertime, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)') OR try_strptime('2000/01/01 ' || upper(replace(ordertime, ' ', '')), '%Y/%m/%d %I:%M:%S%p') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'dliv_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(dliv_date) AS example FROM tro WHERE dliv_date IS NOT NULL AND (NOT regexp_full_match(replace(dliv_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') OR try_strptime(replace(dliv_date, ' ', ''), '%Y/%m/%d') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'dliv_time' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(dliv_time) AS example FROM tro WHERE dliv_time IS NOT NULL AND (NOT regexp_full_match(upper(replace(dliv_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)') OR try_strptime('2000/01/01 ' || upper(replace(dliv_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'payment_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(payment_date) AS example FROM tro WHERE payment_date IS NOT NULL AND (NOT regexp_full_match(replace(payment_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') OR try_strptime(replace(payment_date, ' ', ''), '%Y/%m/%d') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'payment_time' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(payment_time) AS example FROM tro WHERE payment_time IS NOT NULL AND (NOT regexp_full_match(upper(replace(payment_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)') OR try_strptime('2000/01/01 ' || upper(replace(payment_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'base_price' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(base_price) AS example FROM tro WHERE base_price IS NOT NULL AND (NOT regexp_full_match(split_part(base_price, ' ', 1), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') OR TRY_CAST(split_part(base_price, ' ', 1) AS DECIMAL(38,2)) IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(quantity) AS example FROM tro WHERE quantity IS NOT NULL AND (NOT regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(TRY_CAST(TRY_CAST(quantity AS DECIMAL(38,6)) AS DECIMAL(38,0)) AS INTEGER) IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'client_mobile' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(client_mobile) AS example FROM tro WHERE client_mobile IS NOT NULL AND (NOT regexp_full_match(client_mobile, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'card_number' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(card_number) AS example FROM tro WHERE card_number IS NOT NULL AND (NOT regexp_full_match(card_number, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'card_expiratn' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(card_expiratn) AS example FROM tro WHERE card_expiratn IS NOT NULL AND (NOT regexp_full_match(card_expiratn, '[0-9]{2}/[0-9]{2}') OR CAST(substr(card_expiratn, 1, 2) AS INTEGER) NOT BETWEEN 1 AND 12) HAVING COUNT(*) > 0
UNION ALL
SELECT 'trolley' AS table_name, 'packaging' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(packaging) AS example FROM tro WHERE packaging IS NOT NULL AND (NOT regexp_full_match(packaging, '[^ ]+ [^ ]+ .+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'posts' AS table_name, 'post_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(post_date) AS example FROM pst WHERE post_date IS NOT NULL AND (NOT regexp_full_match(replace(post_date, ' ', ''), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') OR try_strptime(replace(post_date, ' ', ''), '%Y/%m/%d') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'posts' AS table_name, 'post_time' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(post_time) AS example FROM pst WHERE post_time IS NOT NULL AND (NOT regexp_full_match(upper(replace(post_time, ' ', '')), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}(AM|PM)') OR try_strptime('2000/01/01 ' || upper(replace(post_time, ' ', '')), '%Y/%m/%d %I:%M:%S%p') IS NULL) HAVING COUNT(*) > 0
UNION ALL
SELECT 'posts' AS table_name, 'score' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(score) AS example FROM pst WHERE score IS NOT NULL AND (NOT regexp_full_match(score, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
UNION ALL
SELECT 'posts' AS table_name, 'likes' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_failed, MIN(likes) AS example FROM pst WHERE likes IS NOT NULL AND (NOT regexp_full_match(likes, '[+-]?[0-9]+')) HAVING COUNT(*) > 0
