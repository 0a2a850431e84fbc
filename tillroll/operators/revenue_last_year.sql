-- revenue_last_year: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH mbounds AS (SELECT MIN(date_trunc('month', metric_date)) AS lo, MAX(date_trunc('month', metric_date)) AS hi FROM daily_product_metrics),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM mbounds),
per_month AS (SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month, SUM(total_revenue) AS revenue FROM daily_product_metrics GROUP BY 1),
mspine AS (SELECT m.month, CAST(p.revenue AS DECIMAL(18,2)) AS revenue FROM months m LEFT JOIN per_month p ON p.month = m.month)
SELECT month, revenue, lag(revenue, 12) OVER (ORDER BY month) AS revenue_last_year FROM mspine ORDER BY month
