-- product_revenue_rank: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH per AS (SELECT product_id, SUM(total_revenue) AS rev FROM daily_product_metrics GROUP BY 1),
names AS (
  SELECT p.name AS product_name, CAST(COALESCE(SUM(per.rev), 0) AS DECIMAL(18,2)) AS revenue
  FROM products p LEFT JOIN per ON per.product_id = p.id GROUP BY p.name
)
SELECT product_name, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS revenue_rank FROM names
