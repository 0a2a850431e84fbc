-- category_margin_bands: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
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
), catperf AS (
  SELECT category, CAST(SUM(lifetime_revenue) AS DECIMAL(18,2)) AS total_revenue,
         CAST(SUM(lifetime_units) AS BIGINT) AS total_units, CAST(SUM(lifetime_orders) AS BIGINT) AS total_orders,
         CAST(SUM(lifetime_profit) AS DECIMAL(18,2)) AS gross_profit, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count
  FROM perf GROUP BY category
), b AS (
  SELECT category, total_revenue, gross_profit,
         CAST(CASE WHEN total_revenue > 0 THEN (CASE WHEN ((CAST((total_revenue) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((gross_profit) * 100) * 100 AS HUGEINT) * 1000)) * sign((CAST((total_revenue) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((gross_profit) * 100) * 100 AS HUGEINT) * 1000)) + abs((CAST((total_revenue) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((total_revenue) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.1 END) ELSE 0 END AS DECIMAL(12,1)) AS margin_pct
  FROM catperf
)
SELECT *, CASE WHEN margin_pct > 50 THEN 'green' WHEN margin_pct > 30 THEN 'orange' ELSE 'red' END AS band FROM b
