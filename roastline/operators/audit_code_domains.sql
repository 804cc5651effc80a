-- Coded values outside their allowed sets.
SELECT 'products' AS table_name, 'domain:coffea' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE coffea IS NOT NULL AND coffea NOT IN ('A', 'C', 'L') GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'domain:roast' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE roast IS NOT NULL AND roast NOT IN ('N', 'H', 'B') GROUP BY 3
UNION ALL
SELECT 'products' AS table_name, 'domain:decaf' AS rule, concat_ws('|', COALESCE(CAST(product AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM products WHERE decaf IS NOT NULL AND decaf NOT IN ('Y', 'N') GROUP BY 3
UNION ALL
SELECT 'references' AS table_name, 'domain:format' AS rule, concat_ws('|', COALESCE(CAST(barcode AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM refs WHERE format IS NOT NULL AND format NOT IN ('C', 'G', 'P', 'R', 'B', 'F') GROUP BY 3
UNION ALL
SELECT 'replacements' AS table_name, 'domain:status' AS rule, concat_ws('|', COALESCE(CAST(taxid AS VARCHAR), ''), COALESCE(CAST(barcode AS VARCHAR), ''), COALESCE(strftime(orderdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM repl WHERE status IS NOT NULL AND status NOT IN ('D', 'P', 'F') GROUP BY 3
