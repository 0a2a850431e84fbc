-- revenue_mom_growth: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH mbounds AS (SELECT MIN(date_trunc('month', metric_date)) AS lo, MAX(date_trunc('month', metric_date)) AS hi FROM daily_product_metrics),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM mbounds),
per_month AS (SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month, SUM(total_revenue) AS revenue FROM daily_product_metrics GROUP BY 1),
mspine AS (SELECT m.month, CAST(p.revenue AS DECIMAL(18,2)) AS revenue FROM months m LEFT JOIN per_month p ON p.month = m.month), l AS (
  SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM mspine
)
SELECT month, revenue, prev_month_revenue,
       CAST(CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL ELSE (CASE WHEN ((CAST((prev_month_revenue) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((((COALESCE(revenue, 0) - prev_month_revenue)) * 100) * 100 AS HUGEINT) * 1000000)) * sign((CAST((prev_month_revenue) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((((COALESCE(revenue, 0) - prev_month_revenue)) * 100) * 100 AS HUGEINT) * 1000000)) + abs((CAST((prev_month_revenue) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((prev_month_revenue) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) END AS DECIMAL(18,4)) AS growth_pct
FROM l ORDER BY month
