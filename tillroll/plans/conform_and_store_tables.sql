-- conform_and_store_tables: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT id, transaction_id, product_id, region_id, quantity, unit_price, discount_pct, total_amount,
       transaction_date, channel, customer_segment, created_at,
       CAST(date_trunc('month', transaction_date) AS DATE) AS month
FROM sales_transactions
