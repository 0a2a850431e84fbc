-- measure_totals: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT region_id, CAST(date_trunc('month', metric_date) AS DATE) AS month,
       CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS total_revenue, CAST(SUM(gross_profit) AS DECIMAL(18,2)) AS gross_profit,
       CAST(SUM(total_orders) AS BIGINT) AS total_orders, CAST(SUM(total_units_sold) AS BIGINT) AS total_units_sold
FROM daily_product_metrics GROUP BY 1, 2
