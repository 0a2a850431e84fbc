-- regional_performance: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH rper AS (
  SELECT region_id, SUM(total_revenue) AS rev, SUM(total_units_sold) AS units, SUM(total_orders) AS orders,
         SUM(gross_profit) AS gp
  FROM daily_product_metrics WHERE region_id IS NOT NULL GROUP BY region_id
), rperf AS (
  SELECT r.id AS region_id, r.name AS region_name, r.country,
         CAST(COALESCE(rper.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST(COALESCE(rper.units, 0) AS BIGINT) AS total_units,
         CAST(COALESCE(rper.orders, 0) AS BIGINT) AS total_orders,
         CAST(COALESCE(rper.gp, 0) AS DECIMAL(18,2)) AS gross_profit
  FROM regions r LEFT JOIN rper ON rper.region_id = r.id
)
SELECT * FROM rperf
