-- list_daily_metrics: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT product_id, region_id, metric_date, total_revenue, total_units_sold, total_orders,
       avg_order_value, avg_discount_pct, gross_profit, profit_margin
FROM daily_product_metrics
WHERE product_id = 1 AND metric_date >= DATE '2025-01-01' AND metric_date <= DATE '2025-03-31'
ORDER BY metric_date DESC, region_id NULLS FIRST, id LIMIT 100
