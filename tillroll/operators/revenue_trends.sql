-- revenue_trends: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH g AS (
  SELECT CAST(date_trunc('week', metric_date) AS DATE) AS period, COALESCE(SUM(total_revenue), 0) AS rev,
         COALESCE(SUM(total_units_sold), 0) AS units, COALESCE(SUM(total_orders), 0) AS orders,
         SUM(avg_order_value) AS aov, COUNT(avg_order_value) AS aov_n, COALESCE(SUM(gross_profit), 0) AS gp
  FROM daily_product_metrics
  WHERE metric_date >= DATE '2025-01-01' AND metric_date <= DATE '2025-12-31'
  GROUP BY 1
)
SELECT period, CAST(rev AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units_sold,
       CAST(orders AS BIGINT) AS orders, CAST(COALESCE((CASE WHEN ((CAST((aov_n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((aov) * 100 AS HUGEINT) * 100)) * sign((CAST((aov_n) AS HUGEINT) * 100)) * ((2 * abs((CAST((aov) * 100 AS HUGEINT) * 100)) + abs((CAST((aov_n) AS HUGEINT) * 100))) // (2 * abs((CAST((aov_n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END), 0) AS DECIMAL(18,2)) AS avg_order_value,
       CAST(gp AS DECIMAL(18,2)) AS gross_profit
FROM g ORDER BY period
