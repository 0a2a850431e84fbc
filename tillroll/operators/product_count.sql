-- product_count: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT p.category_id, c.name AS category, CAST(COUNT(DISTINCT p.id) AS BIGINT) AS product_count
FROM products p JOIN categories c ON p.category_id = c.id GROUP BY 1, 2
