-- channel_mix_by_region: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH g AS (
  SELECT s.region_id, r.name AS region_name, s.channel, CAST(SUM(s.total_amount) AS DECIMAL(18,2)) AS revenue
  FROM sales_transactions s JOIN regions r ON s.region_id = r.id GROUP BY 1, 2, 3
), t AS (SELECT region_id, SUM(revenue) AS total FROM g GROUP BY 1)
SELECT g.region_id, g.region_name, g.channel, g.revenue,
       CAST((CASE WHEN ((CAST((t.total) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((g.revenue) * 100) * 100 AS HUGEINT) * 1000000)) * sign((CAST((t.total) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((g.revenue) * 100) * 100 AS HUGEINT) * 1000000)) + abs((CAST((t.total) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((t.total) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS share_pct
FROM g JOIN t ON g.region_id = t.region_id
