-- overview: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH t AS (
  SELECT COALESCE(SUM(total_revenue), 0) AS rev, COALESCE(SUM(total_orders), 0) AS orders,
         COALESCE(SUM(total_units_sold), 0) AS units, SUM(avg_order_value) AS aov, COUNT(avg_order_value) AS aov_n,
         COALESCE(SUM(gross_profit), 0) AS gp, SUM(profit_margin) AS msum, COUNT(profit_margin) AS mn
  FROM daily_product_metrics
)
SELECT CAST(rev AS DECIMAL(18,2)) AS total_revenue, CAST(orders AS BIGINT) AS total_orders,
       CAST(units AS BIGINT) AS total_units_sold,
       CAST(COALESCE((CASE WHEN ((CAST((aov_n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((aov) * 100 AS HUGEINT) * 100)) * sign((CAST((aov_n) AS HUGEINT) * 100)) * ((2 * abs((CAST((aov) * 100 AS HUGEINT) * 100)) + abs((CAST((aov_n) AS HUGEINT) * 100))) // (2 * abs((CAST((aov_n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END), 0) AS DECIMAL(18,2)) AS avg_order_value,
       CAST(gp AS DECIMAL(18,2)) AS gross_profit,
       CAST(COALESCE((CASE WHEN ((CAST((mn) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((msum) * 100 AS HUGEINT) * 100)) * sign((CAST((mn) AS HUGEINT) * 100)) * ((2 * abs((CAST((msum) * 100 AS HUGEINT) * 100)) + abs((CAST((mn) AS HUGEINT) * 100))) // (2 * abs((CAST((mn) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END), 0) AS DECIMAL(12,2)) AS avg_profit_margin,
       CAST((SELECT COUNT(DISTINCT id) FROM products) AS BIGINT) AS total_products,
       CAST((SELECT COUNT(DISTINCT id) FROM regions) AS BIGINT) AS active_regions
FROM t
