-- measure_ratios: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH g AS (
  SELECT region_id, CAST(date_trunc('month', metric_date) AS DATE) AS month,
         SUM(total_revenue) AS rev, SUM(gross_profit) AS gp, SUM(total_orders) AS orders, SUM(total_units_sold) AS units,
         SUM(profit_margin) AS msum, COUNT(profit_margin) AS mn, SUM(avg_discount_pct) AS dsum, COUNT(avg_discount_pct) AS dn
  FROM daily_product_metrics GROUP BY 1, 2
)
SELECT region_id, month,
       CAST((CASE WHEN ((CAST((rev) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((gp) * 100) * 100 AS HUGEINT) * 1000000)) * sign((CAST((rev) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((gp) * 100) * 100 AS HUGEINT) * 1000000)) + abs((CAST((rev) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS profit_margin_pct,
       CAST((CASE WHEN ((CAST((mn) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((msum) * 100 AS HUGEINT) * 10000)) * sign((CAST((mn) AS HUGEINT) * 100)) * ((2 * abs((CAST((msum) * 100 AS HUGEINT) * 10000)) + abs((CAST((mn) AS HUGEINT) * 100))) // (2 * abs((CAST((mn) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS avg_profit_margin,
       CAST((CASE WHEN ((CAST((orders) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((rev) * 100 AS HUGEINT) * 10000)) * sign((CAST((orders) AS HUGEINT) * 100)) * ((2 * abs((CAST((rev) * 100 AS HUGEINT) * 10000)) + abs((CAST((orders) AS HUGEINT) * 100))) // (2 * abs((CAST((orders) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS avg_order_value,
       CAST((CASE WHEN ((CAST((orders) AS HUGEINT) * 1)) = 0 THEN NULL ELSE CAST(sign((CAST((units) AS HUGEINT) * 10000)) * sign((CAST((orders) AS HUGEINT) * 1)) * ((2 * abs((CAST((units) AS HUGEINT) * 10000)) + abs((CAST((orders) AS HUGEINT) * 1))) // (2 * abs((CAST((orders) AS HUGEINT) * 1)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS avg_units_per_order,
       CAST((CASE WHEN ((CAST((dn) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((dsum) * 100 AS HUGEINT) * 10000)) * sign((CAST((dn) AS HUGEINT) * 100)) * ((2 * abs((CAST((dsum) * 100 AS HUGEINT) * 10000)) + abs((CAST((dn) AS HUGEINT) * 100))) // (2 * abs((CAST((dn) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS avg_discount_pct
FROM g
