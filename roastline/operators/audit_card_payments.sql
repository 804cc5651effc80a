-- Card payments lacking their card details.
SELECT 'client_lines' AS table_name, 'card_payment' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(username AS VARCHAR), ''), COALESCE(CAST(town AS VARCHAR), ''), COALESCE(CAST(country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM client_lines WHERE upper(pay_type) = 'CREDIT CARD' AND cardnum IS NULL GROUP BY 3
UNION ALL
SELECT 'lines_anonym' AS table_name, 'card_payment' AS rule, concat_ws('|', COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), ''), COALESCE(CAST(contact AS VARCHAR), ''), COALESCE(CAST(dliv_town AS VARCHAR), ''), COALESCE(CAST(dliv_country AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM lines_anonym WHERE upper(pay_type) = 'CREDIT CARD' AND (card_comp IS NULL OR card_num IS NULL OR card_holder IS NULL OR card_expir IS NULL) GROUP BY 3
