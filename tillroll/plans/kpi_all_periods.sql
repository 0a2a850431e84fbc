-- kpi_all_periods: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH named AS (
  SELECT d.*, p.sku AS product, c.name AS category, r.name AS region
  FROM daily_product_metrics d LEFT JOIN products p ON d.product_id = p.id
  LEFT JOIN categories c ON p.category_id = c.id LEFT JOIN regions r ON d.region_id = r.id
), series AS (
  SELECT *, unnest(['overall', 'category', 'region', 'product']) AS dimension_type,
         unnest(['all', category, region, product]) AS dimension_value
  FROM named
), spans AS (
  SELECT *, unnest(['daily', 'weekly', 'monthly', 'yearly']) AS period_type, unnest(['day', 'week', 'month', 'year']) AS unit
  FROM series WHERE dimension_value IS NOT NULL
), totals AS (
  SELECT dimension_type, dimension_value, period_type, CAST(date_trunc(unit, metric_date) AS DATE) AS period_start,
         CAST(date_trunc(unit, metric_date) + CAST('1 ' || unit AS INTERVAL) - INTERVAL 1 DAY AS DATE) AS period_end,
         CAST(date_trunc(unit, metric_date) - CAST('1 ' || unit AS INTERVAL) AS DATE) AS before,
         CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(24,4)) AS revenue, COALESCE(SUM(total_units_sold), 0) AS units,
         COALESCE(SUM(total_orders), 0) AS orders, COALESCE(SUM(gross_profit), 0) AS profit
  FROM spans GROUP BY ALL
), kpis AS (
  SELECT dimension_type, dimension_value, period_type, period_start, period_end, before,
         unnest([CASE dimension_type WHEN 'category' THEN 'category_revenue' ELSE 'total_revenue' END,
                 'total_units_sold', 'total_orders', 'gross_profit', 'avg_order_value']) AS kpi_name,
         unnest(['USD', 'units', 'orders', 'USD', 'USD']) AS kpi_unit,
         unnest([revenue, CAST(units AS DECIMAL(24,4)), CAST(orders AS DECIMAL(24,4)), CAST(profit AS DECIMAL(24,4)),
                 CAST(CASE WHEN orders = 0 THEN 0 ELSE sign(revenue) * sign(orders)
                           * ((2 * abs(CAST(revenue * 10000 AS HUGEINT)) + abs(orders)) // (2 * abs(orders))) * 0.0001 END
                      AS DECIMAL(24,4))]) AS kpi_value
  FROM totals
), changes AS (
  SELECT k.*, p.kpi_value AS previous_value, CAST((k.kpi_value - p.kpi_value) * 10000 AS HUGEINT) * 10000 AS part,
         CAST(p.kpi_value * 10000 AS HUGEINT) AS whole
  FROM kpis k LEFT JOIN kpis p
    ON k.kpi_name = p.kpi_name AND k.period_type = p.period_type AND k.dimension_type = p.dimension_type
   AND k.dimension_value = p.dimension_value AND k.before = p.period_start
)
SELECT kpi_name, kpi_value, kpi_unit, period_type, period_start, period_end, dimension_type, dimension_value, previous_value,
       CAST(CASE WHEN whole <> 0 THEN CAST(sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole)))
                                           AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(18,2)) AS change_pct
FROM changes
