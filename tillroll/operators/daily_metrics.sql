-- daily_metrics: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH ext AS (
  SELECT s.id, s.transaction_id, s.product_id, s.region_id, s.quantity, s.unit_price,
         s.discount_pct, s.total_amount, s.transaction_date, s.channel, s.customer_segment,
         p.name AS product_name, p.sku, p.cost AS product_cost, p.category_id,
         c.name AS category_name, r.name AS region_name
  FROM sales_transactions s
  JOIN products p ON s.product_id = p.id
  JOIN categories c ON p.category_id = c.id
  JOIN regions r ON s.region_id = r.id
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, id) AS rn FROM ext
  ) WHERE rn = 1
), filled AS (
  SELECT * REPLACE (COALESCE(discount_pct, 0.00) AS discount_pct,
                    COALESCE(customer_segment, 'unknown') AS customer_segment,
                    COALESCE(channel, 'online') AS channel)
  FROM dedup
), valid AS (
  SELECT * REPLACE (CAST(CASE WHEN discount_pct < 0 THEN 0 WHEN discount_pct > 100 THEN 100 ELSE discount_pct END
                         AS DECIMAL(5,2)) AS discount_pct)
  FROM filled WHERE quantity > 0 AND total_amount > 0 AND unit_price > 0
), checked AS (
  SELECT *, CAST(ROUND(unit_price * quantity * (100 - discount_pct) * 0.01, 2) AS DECIMAL(18,2)) AS expected
  FROM valid
), clean AS (
  SELECT * EXCLUDE (expected, total_amount, repaired),
         CAST(CASE WHEN repaired THEN expected ELSE total_amount END AS DECIMAL(18,2)) AS total_amount, repaired
  FROM (SELECT *, abs(total_amount - expected) > total_amount * 0.01 AS repaired FROM checked)
), profit AS (
  SELECT *, CAST(product_cost * quantity AS DECIMAL(18,2)) AS cost_of_goods,
         CAST(total_amount - product_cost * quantity AS DECIMAL(18,2)) AS gross_profit
  FROM clean
), daily AS (
  SELECT product_id, region_id, CAST(transaction_date AS DATE) AS metric_date,
         SUM(total_amount) AS rev, SUM(quantity) AS units, COUNT(*) AS orders,
         SUM(discount_pct) AS disc, COUNT(discount_pct) AS disc_n, SUM(gross_profit) AS gp
  FROM profit GROUP BY 1, 2, 3
)
SELECT product_id, region_id, metric_date,
       CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST(units AS BIGINT) AS total_units_sold,
       CAST(orders AS BIGINT) AS total_orders,
       CAST((CASE WHEN ((CAST((orders) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((rev) * 100 AS HUGEINT) * 100)) * sign((CAST((orders) AS HUGEINT) * 100)) * ((2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)) + abs((CAST((orders) AS HUGEINT) * 100))) // (2 * abs((CAST((orders) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(18,2)) AS avg_order_value,
       CAST((CASE WHEN ((CAST((disc_n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((disc) * 100 AS HUGEINT) * 100)) * sign((CAST((disc_n) AS HUGEINT) * 100)) * ((2 * abs((CAST((disc) * 100 AS HUGEINT) * 100)) + abs((CAST((disc_n) AS HUGEINT) * 100))) // (2 * abs((CAST((disc_n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(12,2)) AS avg_discount_pct,
       CAST(gp AS DECIMAL(18,2)) AS gross_profit,
       CAST(CASE WHEN rev > 0 THEN (CASE WHEN ((CAST((rev) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((gp) * 100) * 100 AS HUGEINT) * 10000)) * sign((CAST((rev) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((gp) * 100) * 100 AS HUGEINT) * 10000)) + abs((CAST((rev) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) ELSE 0 END AS DECIMAL(12,2)) AS profit_margin
FROM daily
