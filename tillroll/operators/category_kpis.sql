-- category_kpis: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH k AS (
  SELECT CAST(date_trunc('month', d.metric_date) AS DATE) AS period_start, c.name AS dimension_value,
         SUM(d.total_revenue) AS rev
  FROM daily_product_metrics d JOIN products p ON d.product_id = p.id JOIN categories c ON p.category_id = c.id
  GROUP BY 1, 2
)
SELECT 'category_revenue' AS kpi_name, CAST(rev AS DECIMAL(24,4)) AS kpi_value, 'USD' AS kpi_unit, 'monthly' AS period_type, period_start, CAST(last_day(period_start) AS DATE) AS period_end,
       'category' AS dimension_type, dimension_value
FROM k
