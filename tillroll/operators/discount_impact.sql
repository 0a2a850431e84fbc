-- discount_impact: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH g AS (
  SELECT CASE WHEN discount_pct <= 0 THEN '0%' WHEN discount_pct <= 5 THEN '1-5%' WHEN discount_pct <= 10 THEN '5-10%'
            WHEN discount_pct <= 15 THEN '10-15%' WHEN discount_pct <= 20 THEN '15-20%' ELSE '20%+' END AS discount_bin, SUM(total_amount) AS s, COUNT(total_amount) AS n, COUNT(*) AS c
  FROM sales_transactions GROUP BY 1
)
SELECT discount_bin, CAST((CASE WHEN ((CAST((n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((s) * 100 AS HUGEINT) * 10000)) * sign((CAST((n) AS HUGEINT) * 100)) * ((2 * abs((CAST((s) * 100 AS HUGEINT) * 10000)) + abs((CAST((n) AS HUGEINT) * 100))) // (2 * abs((CAST((n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) AS DECIMAL(18,4)) AS avg_amount, CAST(c AS BIGINT) AS order_count FROM g
