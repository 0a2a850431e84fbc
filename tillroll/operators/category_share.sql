-- category_share: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH g AS (
  SELECT c.name AS category, CAST(SUM(d.total_revenue) AS DECIMAL(18,2)) AS revenue
  FROM daily_product_metrics d JOIN products p ON d.product_id = p.id JOIN categories c ON p.category_id = c.id
  GROUP BY 1
), t AS (SELECT SUM(total_revenue) AS total FROM daily_product_metrics)
SELECT category, revenue, CAST((CASE WHEN ((CAST((total) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((revenue) * 100) * 100 AS HUGEINT) * 1000000)) * sign((CAST((total) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((revenue) * 100) * 100 AS HUGEINT) * 1000000)) + abs((CAST((total) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((total) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS share_pct FROM g, t
