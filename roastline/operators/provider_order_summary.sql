-- Provider details with placed/fulfilled orders since 2023-07-01 12:00:00 and mean delivery days.
, counted AS (
  SELECT taxid, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'F') AS f,
         AVG(CASE WHEN deldate IS NOT NULL THEN date_diff('second', orderdate, deldate) / 86400.0 END) AS d
  FROM repl WHERE status IN ('P', 'F') AND orderdate >= TIMESTAMP '2023-07-01 12:00:00'
  GROUP BY taxid
)
SELECT DISTINCT p.taxid, p.name, p.address, p.country, CAST(COALESCE(c.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(c.f, 0) AS BIGINT) AS total_fulfilled, c.d AS avg_delivery_period
FROM providers p LEFT JOIN counted c ON c.taxid = p.taxid
