-- monthly_kpis: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH m AS (
  SELECT CAST(date_trunc('month', metric_date) AS DATE) AS period_start,
         COALESCE(SUM(total_revenue), 0) AS rev, COALESCE(SUM(total_units_sold), 0) AS units,
         COALESCE(SUM(total_orders), 0) AS orders, COALESCE(SUM(gross_profit), 0) AS gp
  FROM daily_product_metrics GROUP BY 1
), k AS (
  SELECT period_start, 'total_revenue' AS kpi_name, CAST(rev AS DECIMAL(24,4)) AS kpi_value, 'USD' AS kpi_unit FROM m
  UNION ALL SELECT period_start, 'total_units_sold', CAST(units AS DECIMAL(24,4)), 'units' FROM m
  UNION ALL SELECT period_start, 'total_orders', CAST(orders AS DECIMAL(24,4)), 'orders' FROM m
  UNION ALL SELECT period_start, 'gross_profit', CAST(gp AS DECIMAL(24,4)), 'USD' FROM m
  UNION ALL SELECT period_start, 'avg_order_value',
         CAST(CASE WHEN orders = 0 THEN 0 ELSE (CASE WHEN ((CAST((orders) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((rev) * 100 AS HUGEINT) * 10000)) * sign((CAST((orders) AS HUGEINT) * 100)) * ((2 * abs((CAST((rev) * 100 AS HUGEINT) * 10000)) + abs((CAST((orders) AS HUGEINT) * 100))) // (2 * abs((CAST((orders) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) END AS DECIMAL(24,4)), 'USD' FROM m
)
SELECT kpi_name, kpi_value, kpi_unit, 'monthly' AS period_type, period_start, CAST(last_day(period_start) AS DATE) AS period_end, 'overall' AS dimension_type, 'all' AS dimension_value FROM k
