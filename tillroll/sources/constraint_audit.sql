-- constraint_audit: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT 'categories' AS table_name, 'primary_key(id)' AS rule,
       CAST((SELECT COUNT(*) FROM categories WHERE id IS NULL)
          + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM categories WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'categories', 'unique(name)',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM categories WHERE name IS NOT NULL GROUP BY name) WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'categories', 'not_null(name)', CAST((SELECT COUNT(*) FROM categories WHERE name IS NULL) AS BIGINT)
UNION ALL
SELECT 'categories', 'max_length(name,100)', CAST((SELECT COUNT(*) FROM categories WHERE length(name) > 100) AS BIGINT)
UNION ALL
SELECT 'regions' AS table_name, 'primary_key(id)' AS rule,
       CAST((SELECT COUNT(*) FROM regions WHERE id IS NULL)
          + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM regions WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'regions', 'unique(name)',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM regions WHERE name IS NOT NULL GROUP BY name) WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'regions', 'not_null(name)', CAST((SELECT COUNT(*) FROM regions WHERE name IS NULL) AS BIGINT)
UNION ALL
SELECT 'regions', 'not_null(country)', CAST((SELECT COUNT(*) FROM regions WHERE country IS NULL) AS BIGINT)
UNION ALL
SELECT 'regions', 'max_length(name,100)', CAST((SELECT COUNT(*) FROM regions WHERE length(name) > 100) AS BIGINT)
UNION ALL
SELECT 'regions', 'max_length(country,100)', CAST((SELECT COUNT(*) FROM regions WHERE length(country) > 100) AS BIGINT)
UNION ALL
SELECT 'regions', 'max_length(timezone,50)', CAST((SELECT COUNT(*) FROM regions WHERE length(timezone) > 50) AS BIGINT)
UNION ALL
SELECT 'products' AS table_name, 'primary_key(id)' AS rule,
       CAST((SELECT COUNT(*) FROM products WHERE id IS NULL)
          + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM products WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'products', 'unique(sku)',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM products WHERE sku IS NOT NULL GROUP BY sku) WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'products', 'not_null(sku)', CAST((SELECT COUNT(*) FROM products WHERE sku IS NULL) AS BIGINT)
UNION ALL
SELECT 'products', 'not_null(name)', CAST((SELECT COUNT(*) FROM products WHERE name IS NULL) AS BIGINT)
UNION ALL
SELECT 'products', 'not_null(price)', CAST((SELECT COUNT(*) FROM products WHERE price IS NULL) AS BIGINT)
UNION ALL
SELECT 'products', 'not_null(cost)', CAST((SELECT COUNT(*) FROM products WHERE cost IS NULL) AS BIGINT)
UNION ALL
SELECT 'products', 'max_length(sku,50)', CAST((SELECT COUNT(*) FROM products WHERE length(sku) > 50) AS BIGINT)
UNION ALL
SELECT 'products', 'max_length(name,255)', CAST((SELECT COUNT(*) FROM products WHERE length(name) > 255) AS BIGINT)
UNION ALL
SELECT 'products', 'foreign_key(category_id)',
       CAST((SELECT COUNT(*) FROM products x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.id = x.category_id)) AS BIGINT)
UNION ALL
SELECT 'sales_transactions' AS table_name, 'primary_key(id)' AS rule,
       CAST((SELECT COUNT(*) FROM sales_transactions WHERE id IS NULL)
          + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM sales_transactions WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'sales_transactions', 'not_null(quantity)', CAST((SELECT COUNT(*) FROM sales_transactions WHERE quantity IS NULL) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'not_null(unit_price)', CAST((SELECT COUNT(*) FROM sales_transactions WHERE unit_price IS NULL) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'not_null(total_amount)', CAST((SELECT COUNT(*) FROM sales_transactions WHERE total_amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'not_null(transaction_date)', CAST((SELECT COUNT(*) FROM sales_transactions WHERE transaction_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'max_length(channel,50)', CAST((SELECT COUNT(*) FROM sales_transactions WHERE length(channel) > 50) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'max_length(customer_segment,50)', CAST((SELECT COUNT(*) FROM sales_transactions WHERE length(customer_segment) > 50) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'uuid(transaction_id)',
       CAST((SELECT COUNT(*) FROM sales_transactions WHERE transaction_id IS NOT NULL AND NOT regexp_full_match(transaction_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'foreign_key(product_id)',
       CAST((SELECT COUNT(*) FROM sales_transactions x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = x.product_id)) AS BIGINT)
UNION ALL
SELECT 'sales_transactions', 'foreign_key(region_id)',
       CAST((SELECT COUNT(*) FROM sales_transactions x WHERE x.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.id = x.region_id)) AS BIGINT)
UNION ALL
SELECT 'daily_product_metrics' AS table_name, 'primary_key(id)' AS rule,
       CAST((SELECT COUNT(*) FROM daily_product_metrics WHERE id IS NULL)
          + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM daily_product_metrics WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'daily_product_metrics', 'unique(product_id,region_id,metric_date)',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM daily_product_metrics WHERE product_id IS NOT NULL AND region_id IS NOT NULL AND metric_date IS NOT NULL GROUP BY product_id, region_id, metric_date) WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'daily_product_metrics', 'not_null(metric_date)', CAST((SELECT COUNT(*) FROM daily_product_metrics WHERE metric_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_product_metrics', 'foreign_key(product_id)',
       CAST((SELECT COUNT(*) FROM daily_product_metrics x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = x.product_id)) AS BIGINT)
UNION ALL
SELECT 'daily_product_metrics', 'foreign_key(region_id)',
       CAST((SELECT COUNT(*) FROM daily_product_metrics x WHERE x.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions p WHERE p.id = x.region_id)) AS BIGINT)
UNION ALL
SELECT 'kpi_summary' AS table_name, 'primary_key(id)' AS rule,
       CAST((SELECT COUNT(*) FROM kpi_summary WHERE id IS NULL)
          + COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM kpi_summary WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'kpi_summary', 'unique(kpi_name,period_type,period_start,dimension_type,dimension_value)',
       CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM kpi_summary WHERE kpi_name IS NOT NULL AND period_type IS NOT NULL AND period_start IS NOT NULL AND dimension_type IS NOT NULL AND dimension_value IS NOT NULL GROUP BY kpi_name, period_type, period_start, dimension_type, dimension_value) WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'not_null(kpi_name)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE kpi_name IS NULL) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'not_null(period_type)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE period_type IS NULL) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'not_null(period_start)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE period_start IS NULL) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'not_null(period_end)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE period_end IS NULL) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'max_length(kpi_name,100)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE length(kpi_name) > 100) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'max_length(kpi_unit,20)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE length(kpi_unit) > 20) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'max_length(period_type,20)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE length(period_type) > 20) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'max_length(dimension_type,50)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE length(dimension_type) > 50) AS BIGINT)
UNION ALL
SELECT 'kpi_summary', 'max_length(dimension_value,100)', CAST((SELECT COUNT(*) FROM kpi_summary WHERE length(dimension_value) > 100) AS BIGINT)
