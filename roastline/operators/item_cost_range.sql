-- Lowest and highest cost and provider count per item.
SELECT barcode, MIN(cost) AS min_cost, MAX(cost) AS max_cost, CAST(COUNT(DISTINCT taxid) AS BIGINT) AS n_providers
FROM supply_lines GROUP BY barcode
