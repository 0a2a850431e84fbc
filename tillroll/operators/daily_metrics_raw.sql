-- daily_metrics_raw: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH lines AS (
  SELECT s.*, p.cost FROM sales_transactions s JOIN products p ON s.product_id = p.id
), g AS (
  SELECT product_id, region_id, CAST(transaction_date AS DATE) AS metric_date,
         SUM(total_amount) AS rev, SUM(quantity) AS units, COUNT(*) AS orders,
         SUM(discount_pct) AS disc, COUNT(discount_pct) AS disc_n, SUM(quantity * cost) AS cogs
  FROM lines GROUP BY 1, 2, 3
)
SELECT product_id, region_id, metric_date, CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST(units AS BIGINT) AS total_units_sold, CAST(orders AS BIGINT) AS total_orders,
       CAST((CASE WHEN ((CAST((orders) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((rev) * 100 AS HUGEINT) * 100)) * sign((CAST((orders) AS HUGEINT) * 100)) * ((2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)) + abs((CAST((orders) AS HUGEINT) * 100))) // (2 * abs((CAST((orders) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(18,2)) AS avg_order_value,
       CAST((CASE WHEN ((CAST((disc_n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((disc) * 100 AS HUGEINT) * 100)) * sign((CAST((disc_n) AS HUGEINT) * 100)) * ((2 * abs((CAST((disc) * 100 AS HUGEINT) * 100)) + abs((CAST((disc_n) AS HUGEINT) * 100))) // (2 * abs((CAST((disc_n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(12,2)) AS avg_discount_pct,
       CAST(rev - cogs AS DECIMAL(18,2)) AS gross_profit,
       CAST((CASE WHEN ((CAST((rev) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((((rev - cogs)) * 100) * 100 AS HUGEINT) * 10000)) * sign((CAST((rev) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((((rev - cogs)) * 100) * 100 AS HUGEINT) * 10000)) + abs((CAST((rev) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(12,2)) AS profit_margin
FROM g
