-- list_products: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH m AS (
  SELECT p.id, p.sku, p.name, p.category_id, p.price, p.cost, p.stock_quantity, p.is_active, p.launch_date,
         p.description, {'id': c.id, 'name': c.name, 'description': c.description} AS category
  FROM products p JOIN categories c ON p.category_id = c.id
  WHERE c.name ILIKE '%home%' AND p.price >= 10.00 AND p.price <= 100.00 AND p.name ILIKE '%kettle%'
)
SELECT *, CAST((SELECT COUNT(*) FROM m) AS BIGINT) AS total FROM m ORDER BY id LIMIT 50
