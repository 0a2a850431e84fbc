-- revenue_30d_avg: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH bounds AS (SELECT MIN(metric_date) AS lo, MAX(metric_date) AS hi FROM daily_product_metrics),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
per_day AS (SELECT metric_date AS date, SUM(total_revenue) AS revenue FROM daily_product_metrics GROUP BY 1),
spine AS (SELECT d.date, CAST(p.revenue AS DECIMAL(18,2)) AS revenue FROM days d LEFT JOIN per_day p ON p.date = d.date), w AS (
  SELECT date, revenue,
         SUM(revenue) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS s,
         COUNT(revenue) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS n
  FROM spine
)
SELECT date, revenue, CAST((CASE WHEN ((CAST((n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((s) * 100 AS HUGEINT) * 10000)) * sign((CAST((n) AS HUGEINT) * 100)) * ((2 * abs((CAST((s) * 100 AS HUGEINT) * 10000)) + abs((CAST((n) AS HUGEINT) * 100))) // (2 * abs((CAST((n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS revenue_30d_avg FROM w ORDER BY date
