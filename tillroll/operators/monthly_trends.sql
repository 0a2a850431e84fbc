-- monthly_trends: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH m AS (
  SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month, SUM(total_revenue) AS rev,
         SUM(total_units_sold) AS units, SUM(total_orders) AS orders, SUM(avg_order_value) AS aov,
         COUNT(avg_order_value) AS aov_n, SUM(gross_profit) AS gp, SUM(profit_margin) AS msum,
         COUNT(profit_margin) AS mn
  FROM daily_product_metrics GROUP BY 1
)
SELECT month, CAST(rev AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units_sold,
       CAST(orders AS BIGINT) AS orders, CAST((CASE WHEN ((CAST((aov_n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((aov) * 100 AS HUGEINT) * 100)) * sign((CAST((aov_n) AS HUGEINT) * 100)) * ((2 * abs((CAST((aov) * 100 AS HUGEINT) * 100)) + abs((CAST((aov_n) AS HUGEINT) * 100))) // (2 * abs((CAST((aov_n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(18,2)) AS avg_order_value,
       CAST(gp AS DECIMAL(18,2)) AS gross_profit,
       CAST((CASE WHEN ((CAST((mn) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((msum) * 100 AS HUGEINT) * 100)) * sign((CAST((mn) AS HUGEINT) * 100)) * ((2 * abs((CAST((msum) * 100 AS HUGEINT) * 100)) + abs((CAST((mn) AS HUGEINT) * 100))) // (2 * abs((CAST((mn) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(12,2)) AS avg_profit_margin
FROM m ORDER BY month
