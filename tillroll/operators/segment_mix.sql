-- segment_mix: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH per AS (
  SELECT customer_segment, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS line_count
  FROM sales_transactions GROUP BY customer_segment
), t AS (SELECT SUM(revenue) AS total FROM per)
SELECT customer_segment, revenue, line_count,
       CAST(CASE WHEN t.total > 0 THEN (CASE WHEN ((CAST((t.total) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((revenue) * 100) * 100 AS HUGEINT) * 1000000)) * sign((CAST((t.total) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((revenue) * 100) * 100 AS HUGEINT) * 1000000)) + abs((CAST((t.total) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((t.total) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) END AS DECIMAL(18,4)) AS share_pct
FROM per, t
