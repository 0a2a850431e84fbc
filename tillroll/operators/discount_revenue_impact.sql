-- discount_revenue_impact: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(ROUND(SUM(unit_price * quantity * discount_pct) * 0.01, 4) AS DECIMAL(24,4)) AS discount_given
FROM sales_transactions GROUP BY 1
