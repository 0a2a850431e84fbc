-- regional_growth: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH monthly AS (
  SELECT d.region_id, CAST(date_trunc('month', d.metric_date) AS DATE) AS month, SUM(d.total_revenue) AS revenue
  FROM daily_product_metrics d WHERE d.region_id IN (SELECT id FROM regions) GROUP BY 1, 2
), months AS (
  SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM monthly
), grid AS (
  SELECT r.id AS region_id, r.name AS region_name, m.month FROM regions r, months m
), full_grid AS (
  SELECT g.region_id, g.region_name, g.month, CAST(m.revenue AS DECIMAL(18,2)) AS revenue
  FROM grid g LEFT JOIN monthly m ON m.region_id = g.region_id AND m.month = g.month
), lagged AS (
  SELECT *, lag(revenue) OVER (PARTITION BY region_id ORDER BY month) AS prev_revenue FROM full_grid
)
SELECT region_id, region_name, month, revenue, prev_revenue,
       CAST(CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL ELSE (CASE WHEN ((CAST((prev_revenue) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((((COALESCE(revenue, 0) - prev_revenue)) * 100) * 100 AS HUGEINT) * 1000000)) * sign((CAST((prev_revenue) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((((COALESCE(revenue, 0) - prev_revenue)) * 100) * 100 AS HUGEINT) * 1000000)) + abs((CAST((prev_revenue) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((prev_revenue) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) END AS DECIMAL(18,4)) AS growth_pct
FROM lagged
