-- reconcile_amounts: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH ext AS (
  SELECT s.id, s.transaction_id, s.product_id, s.region_id, s.quantity, s.unit_price,
         s.discount_pct, s.total_amount, s.transaction_date, s.channel, s.customer_segment,
         p.name AS product_name, p.sku, p.cost AS product_cost, p.category_id,
         c.name AS category_name, r.name AS region_name
  FROM sales_transactions s
  JOIN products p ON s.product_id = p.id
  JOIN categories c ON p.category_id = c.id
  JOIN regions r ON s.region_id = r.id
), v AS (
  SELECT id, transaction_id, total_amount AS stored_total,
         CAST(ROUND(unit_price * quantity * (100 - CASE WHEN COALESCE(discount_pct, 0) < 0 THEN 0
              WHEN COALESCE(discount_pct, 0) > 100 THEN 100 ELSE COALESCE(discount_pct, 0) END) * 0.01, 2)
              AS DECIMAL(18,2)) AS expected_total
  FROM ext WHERE quantity > 0 AND total_amount > 0 AND unit_price > 0
)
SELECT id, transaction_id, stored_total, expected_total,
       abs(stored_total - expected_total) > stored_total * 0.01 AS repaired,
       CAST(CASE WHEN abs(stored_total - expected_total) > stored_total * 0.01 THEN expected_total
            ELSE stored_total END AS DECIMAL(18,2)) AS total_amount
FROM v
