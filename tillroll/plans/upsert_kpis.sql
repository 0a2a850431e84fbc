-- upsert_kpis: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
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
), overall AS (
  SELECT kpi_name, kpi_value, kpi_unit, 'monthly' AS period_type, period_start, CAST(last_day(period_start) AS DATE) AS period_end, 'overall' AS dimension_type, 'all' AS dimension_value FROM k
), cat AS (
SELECT * FROM (WITH k AS (
  SELECT CAST(date_trunc('month', d.metric_date) AS DATE) AS period_start, c.name AS dimension_value,
         SUM(d.total_revenue) AS rev
  FROM daily_product_metrics d JOIN products p ON d.product_id = p.id JOIN categories c ON p.category_id = c.id
  GROUP BY 1, 2
)
SELECT 'category_revenue' AS kpi_name, CAST(rev AS DECIMAL(24,4)) AS kpi_value, 'USD' AS kpi_unit, 'monthly' AS period_type, period_start, CAST(last_day(period_start) AS DATE) AS period_end,
       'category' AS dimension_type, dimension_value
FROM k)
), upd AS (SELECT * FROM overall UNION ALL SELECT * FROM cat)
SELECT COALESCE(t.kpi_name, u.kpi_name) AS kpi_name,
       CAST(CASE WHEN u.kpi_name IS NOT NULL THEN u.kpi_value ELSE t.kpi_value END AS DECIMAL(24,4)) AS kpi_value,
       CASE WHEN t.kpi_name IS NOT NULL THEN t.kpi_unit ELSE u.kpi_unit END AS kpi_unit,
       COALESCE(t.period_type, u.period_type) AS period_type,
       COALESCE(t.period_start, u.period_start) AS period_start,
       CASE WHEN t.kpi_name IS NOT NULL THEN t.period_end ELSE u.period_end END AS period_end,
       CASE WHEN t.kpi_name IS NOT NULL THEN t.dimension_type ELSE u.dimension_type END AS dimension_type,
       CASE WHEN t.kpi_name IS NOT NULL THEN t.dimension_value ELSE u.dimension_value END AS dimension_value,
       CAST(t.previous_value AS DECIMAL(24,4)) AS previous_value,
       CAST(t.change_pct AS DECIMAL(12,2)) AS change_pct
FROM kpi_summary t FULL OUTER JOIN upd u
  ON t.kpi_name IS NOT DISTINCT FROM u.kpi_name AND t.period_type IS NOT DISTINCT FROM u.period_type
 AND t.period_start IS NOT DISTINCT FROM u.period_start AND t.dimension_type IS NOT DISTINCT FROM u.dimension_type
 AND t.dimension_value IS NOT DISTINCT FROM u.dimension_value
