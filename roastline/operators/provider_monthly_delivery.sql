-- Placed and fulfilled orders and mean delivery days per provider and month.
SELECT taxid, strftime(orderdate, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS n_orders,
       CAST(COUNT(*) FILTER (WHERE status = 'F') AS BIGINT) AS n_fulfilled,
       AVG(CASE WHEN deldate IS NOT NULL THEN date_diff('second', orderdate, deldate) / 86400.0 END) AS avg_delivery_days
FROM repl WHERE status IN ('P', 'F') GROUP BY taxid, strftime(orderdate, '%Y-%m')
