-- extract_products: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT p.id, p.sku, p.name, p.category_id, p.price, p.cost, p.stock_quantity, p.is_active, p.launch_date,
       p.description, p.created_at, p.updated_at, c.name AS category_name
FROM products p JOIN categories c ON p.category_id = c.id
