-- sales_by_period: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH g AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS period, SUM(total_amount) AS rev,
         SUM(quantity) AS units, COUNT(*) AS orders, COUNT(total_amount) AS n
  FROM sales_transactions GROUP BY 1
)
SELECT period, CAST(rev AS DECIMAL(18,2)) AS total_revenue, CAST(units AS BIGINT) AS total_units,
       CAST(orders AS BIGINT) AS total_orders, CAST((CASE WHEN ((CAST((n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((rev) * 100 AS HUGEINT) * 100)) * sign((CAST((n) AS HUGEINT) * 100)) * ((2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)) + abs((CAST((n) AS HUGEINT) * 100))) // (2 * abs((CAST((n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(18,2)) AS avg_order_value
FROM g ORDER BY period
