-- get_product: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT p.id, p.sku, p.name, p.category_id, p.price, p.cost, p.stock_quantity, p.is_active, p.launch_date,
       p.description,
       CASE WHEN c.id IS NULL THEN NULL ELSE {'id': c.id, 'name': c.name, 'description': c.description} END AS category
FROM products p LEFT JOIN categories c ON p.category_id = c.id
WHERE p.id = 1
