-- monthly_kpis_bootstrap: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH m AS (
  SELECT CAST(date_trunc('month', metric_date) AS DATE) AS period_start,
         SUM(total_revenue) AS rev, SUM(total_units_sold) AS units, SUM(gross_profit) AS gp,
         SUM(avg_order_value) AS aov, COUNT(avg_order_value) AS aov_n
  FROM daily_product_metrics GROUP BY 1
), k AS (
  SELECT period_start, 'total_revenue' AS kpi_name, CAST(rev AS DECIMAL(24,4)) AS kpi_value, 'USD' AS kpi_unit FROM m
  UNION ALL SELECT period_start, 'total_units_sold', CAST(units AS DECIMAL(24,4)), 'units' FROM m
  UNION ALL SELECT period_start, 'gross_profit', CAST(gp AS DECIMAL(24,4)), 'USD' FROM m
  UNION ALL SELECT period_start, 'avg_order_value', CAST((CASE WHEN ((CAST((aov_n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((aov) * 100 AS HUGEINT) * 100)) * sign((CAST((aov_n) AS HUGEINT) * 100)) * ((2 * abs((CAST((aov) * 100 AS HUGEINT) * 100)) + abs((CAST((aov_n) AS HUGEINT) * 100))) // (2 * abs((CAST((aov_n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(24,4)), 'USD' FROM m
)
SELECT kpi_name, kpi_value, kpi_unit, 'monthly' AS period_type, period_start, CAST(last_day(period_start) AS DATE) AS period_end, 'overall' AS dimension_type, 'all' AS dimension_value FROM k
