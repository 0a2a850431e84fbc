-- region_category_matrix: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH g AS (
  SELECT d.region_id, r.name AS region_name, c.name AS category,
         CAST(SUM(d.total_revenue) AS DECIMAL(18,2)) AS revenue, CAST(SUM(d.gross_profit) AS DECIMAL(18,2)) AS gross_profit
  FROM daily_product_metrics d
  JOIN products p ON d.product_id = p.id
  JOIN categories c ON p.category_id = c.id
  JOIN regions r ON d.region_id = r.id
  GROUP BY 1, 2, 3
)
SELECT region_id, region_name, category, revenue, gross_profit,
       CAST(CASE WHEN revenue > 0 THEN (CASE WHEN ((CAST((revenue) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((gross_profit) * 100) * 100 AS HUGEINT) * 10000)) * sign((CAST((revenue) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((gross_profit) * 100) * 100 AS HUGEINT) * 10000)) + abs((CAST((revenue) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((revenue) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) END AS DECIMAL(12,2)) AS margin_pct
FROM g
