-- channel_share: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH d AS (
  SELECT channel, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue FROM sales_transactions GROUP BY channel
), t AS (SELECT SUM(revenue) AS total FROM d)
SELECT channel, revenue, CAST((CASE WHEN ((CAST((total) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((revenue) * 100) * 100 AS HUGEINT) * 1000000)) * sign((CAST((total) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((revenue) * 100) * 100 AS HUGEINT) * 1000000)) + abs((CAST((total) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((total) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS share_pct
FROM d, t WHERE t.total > 0
