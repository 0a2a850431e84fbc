-- extract_daily_metrics: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT * FROM daily_product_metrics
WHERE metric_date >= DATE '2025-01-01' AND metric_date <= DATE '2025-12-31'
