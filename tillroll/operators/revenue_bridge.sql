-- revenue_bridge: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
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
), sold AS (
  SELECT category_id, product_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS r, CAST(sum(quantity) AS HUGEINT) AS q
  FROM clean GROUP BY ALL
), pairs AS (
  SELECT COALESCE(a.category_id, b.category_id) AS category_id,
         COALESCE(a.month, CAST(b.month + INTERVAL 12 MONTH AS DATE)) AS month,
         b.r AS r0, b.q AS q0, a.r AS r1, a.q AS q1
  FROM sold a FULL JOIN sold b
    ON a.product_id = b.product_id AND a.month = CAST(b.month + INTERVAL 12 MONTH AS DATE)
), sums AS (
  SELECT category_id, month, COALESCE(sum(r0), 0) AS p0, COALESCE(sum(r1), 0) AS p1,
         COALESCE(sum(r1) FILTER (r0 IS NULL), 0) AS added, COALESCE(sum(r0) FILTER (r1 IS NULL), 0) AS dropped,
         COALESCE(sum((2 * r0 * q1 + q0) // (2 * q0)), 0) AS s,
         COALESCE(sum(r0) FILTER (r1 IS NOT NULL), 0) AS big_r0, COALESCE(sum(r1) FILTER (r0 IS NOT NULL), 0) AS big_r1,
         sum(q0) FILTER (r1 IS NOT NULL) AS big_q0, sum(q1) FILTER (r0 IS NOT NULL) AS big_q1
  FROM pairs GROUP BY ALL
), effects AS (
  SELECT *, COALESCE((2 * CAST(big_r0 AS HUGEINT) * CAST(big_q1 AS HUGEINT) + CAST(big_q0 AS HUGEINT))
                     // (2 * CAST(big_q0 AS HUGEINT)), 0) AS v
  FROM sums
  WHERE month BETWEEN (SELECT CAST(min(month) + INTERVAL 12 MONTH AS DATE) FROM sold) AND (SELECT max(month) FROM sold)
)
SELECT category_id, month,
       CAST(CAST(p0 AS DECIMAL(30,2)) * 0.01 AS DECIMAL(18,2)) AS prior_revenue,
       CAST(CAST(p1 AS DECIMAL(30,2)) * 0.01 AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(added AS DECIMAL(30,2)) * 0.01 AS DECIMAL(18,2)) AS new_products,
       CAST(CAST(-dropped AS DECIMAL(30,2)) * 0.01 AS DECIMAL(18,2)) AS dropped_products,
       CAST(CAST(v - big_r0 AS DECIMAL(30,2)) * 0.01 AS DECIMAL(18,2)) AS volume_effect,
       CAST(CAST(s - v AS DECIMAL(30,2)) * 0.01 AS DECIMAL(18,2)) AS mix_effect,
       CAST(CAST(big_r1 - s AS DECIMAL(30,2)) * 0.01 AS DECIMAL(18,2)) AS price_effect
FROM effects
