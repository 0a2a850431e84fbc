-- revenue_mtd: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH bounds AS (SELECT MIN(metric_date) AS lo, MAX(metric_date) AS hi FROM daily_product_metrics),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
per_day AS (SELECT metric_date AS date, SUM(total_revenue) AS revenue FROM daily_product_metrics GROUP BY 1),
spine AS (SELECT d.date, CAST(p.revenue AS DECIMAL(18,2)) AS revenue FROM days d LEFT JOIN per_day p ON p.date = d.date)
SELECT date, revenue, CAST(SUM(revenue) OVER (PARTITION BY date_trunc('month', date) ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS revenue_mtd
FROM spine ORDER BY date
