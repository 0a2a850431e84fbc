-- clean_sales: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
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
)
SELECT id, transaction_id, product_id, region_id, quantity, unit_price, discount_pct, total_amount,
       transaction_date, channel, customer_segment, product_name, sku, product_cost, category_id,
       category_name, region_name
FROM clean
