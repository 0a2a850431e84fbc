-- product_comparison: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH per AS (
  SELECT product_id, SUM(total_revenue) AS rev, SUM(total_units_sold) AS units, SUM(total_orders) AS orders,
         SUM(gross_profit) AS gp, SUM(profit_margin) AS msum, COUNT(profit_margin) AS mn
  FROM daily_product_metrics GROUP BY product_id
), perf AS (
  SELECT p.id AS product_id, p.sku, p.name AS product_name, c.name AS category, p.price, p.cost,
         CAST(COALESCE(per.rev, 0) AS DECIMAL(18,2)) AS lifetime_revenue,
         CAST(COALESCE(per.units, 0) AS BIGINT) AS lifetime_units,
         CAST(COALESCE(per.orders, 0) AS BIGINT) AS lifetime_orders,
         CAST(COALESCE(per.gp, 0) AS DECIMAL(18,2)) AS lifetime_profit,
         CAST(COALESCE((CASE WHEN ((CAST((per.mn) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((per.msum) * 100 AS HUGEINT) * 100)) * sign((CAST((per.mn) AS HUGEINT) * 100)) * ((2 * abs((CAST((per.msum) * 100 AS HUGEINT) * 100)) + abs((CAST((per.mn) AS HUGEINT) * 100))) // (2 * abs((CAST((per.mn) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END), 0) AS DECIMAL(12,2)) AS avg_profit_margin
  FROM products p JOIN categories c ON p.category_id = c.id LEFT JOIN per ON per.product_id = p.id
), top AS (
  SELECT * FROM perf ORDER BY lifetime_revenue DESC, product_id LIMIT 20
), kept AS (
  SELECT * FROM top WHERE category = 'Electronics'
), u AS (SELECT MAX(lifetime_units) AS mx FROM kept)
SELECT product_id, product_name, lifetime_revenue AS revenue, avg_profit_margin AS margin, lifetime_units AS units,
       CAST(CASE WHEN u.mx > 0 THEN greatest(10, (CASE WHEN ((CAST((u.mx) AS HUGEINT) * 1)) = 0 THEN NULL ELSE CAST(sign((CAST((lifetime_units * 50) AS HUGEINT) * 10000)) * sign((CAST((u.mx) AS HUGEINT) * 1)) * ((2 * abs((CAST((lifetime_units * 50) AS HUGEINT) * 10000)) + abs((CAST((u.mx) AS HUGEINT) * 1))) // (2 * abs((CAST((u.mx) AS HUGEINT) * 1)))) AS DECIMAL(38,0)) * 0.0001 END)) ELSE 10 END AS DECIMAL(18,4)) AS size
FROM kept, u
