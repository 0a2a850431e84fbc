-- list_sales: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH m AS (
  SELECT id, transaction_id, product_id, region_id, quantity, unit_price, discount_pct, total_amount,
         transaction_date, channel, customer_segment, created_at
  FROM sales_transactions
  WHERE region_id = 1 AND channel = 'online'
    AND transaction_date >= TIMESTAMP '2025-06-01 00:00:00' AND transaction_date <= TIMESTAMP '2025-06-30 00:00:00'
)
SELECT *, CAST((SELECT COUNT(*) FROM m) AS BIGINT) AS total FROM m
ORDER BY transaction_date DESC, id LIMIT 100 OFFSET 100
