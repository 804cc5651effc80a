-- Clients with neither an e-mail nor a mobile.
SELECT 'clients' AS table_name, 'contact' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM clients WHERE email IS NULL AND mobile IS NULL GROUP BY 3
